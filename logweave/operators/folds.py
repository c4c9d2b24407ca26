"""Ordered folds per key and per-record handlers.

``fold_by_key`` runs a user fold -- an initial value and a step that combines
the accumulator with the next element, which need not be associative -- over
each key's rows in a given order.  For groups bounded by construction (a time
window of one sensor) it stays in the JVM: the group's rows are sorted into an
array and folded with the built-in ``aggregate``.  A group is one task, so the
key must bound it (include a time bucket for long histories).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], element: Column,
                init: Column, step: Callable[[Column, Column], Column],
                finish: Callable[[Column], Column] | None = None) -> DataFrame:
    """Fold ``element`` over each group's rows in ``order``: ``acc = step(acc, x)`` from ``init``."""
    sort_key = F.struct(*[F.col(c) for c in order])
    rows = F.array_sort(F.collect_list(F.struct(sort_key.alias("_k"), element.alias("_x"))))
    folded = F.aggregate(F.transform(rows, lambda r: r["_x"]), init, step,
                         finish if finish is not None else (lambda acc: acc))
    return df.groupBy(*keys).agg(folded.alias("result"))


def for_each(df: DataFrame, handler: Callable[[dict], None], on_error: Callable[[dict, Exception], str],
             key_cols: Sequence[str]) -> DataFrame:
    """Call ``handler`` on every row on the executors; report each row's outcome.

    Returns ``key_cols`` plus ``outcome`` ('handled' or 'failed') and ``error``
    (the error handler's text).  In a stream, run it inside ``foreachBatch``:
    the batch's offsets are committed only after the batch function returns.
    """
    key_cols = list(key_cols)
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields
                        if f.name in key_cols] + ["outcome string", "error string"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            outcomes, errors = [], []
            for rec in pdf.to_dict("records"):
                try:
                    handler(rec)
                    outcomes.append("handled")
                    errors.append(None)
                except Exception as exc:
                    outcomes.append("failed")
                    errors.append(on_error(rec, exc))
            out = pdf[key_cols].copy()
            out["outcome"] = outcomes
            out["error"] = errors
            yield out
    return df.mapInPandas(run, schema)
