"""Embedding near-duplicates by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.statistics import bounded_sample
from logweave.session import materialize

_GROUP = ["label", "size"]
#: Sequence intervals no longer than this are compared completely.
_LEAF = 128


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision; scaling by the largest component first avoids overflow."""
    x = vectors.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def leading_directions(sample: list, count: int) -> dict[int, np.ndarray]:
    """The principal directions of the sampled unit vectors, per vector size."""
    sizes: dict[int, list] = {}
    for vector in sample:
        sizes.setdefault(len(vector), []).append(vector)
    out = {}
    for size, own in sizes.items():
        x = unit_rows(np.array(own))
        x = x - x.mean(0)
        out[size] = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :count]
    return out


def _project(unit: np.ndarray, directions: dict[int, np.ndarray], count: int) -> np.ndarray:
    """Coordinates on the leading directions; sizes outside the sample use their first components."""
    size = unit.shape[1]
    spots = unit @ directions.get(size, np.eye(size, min(size, count)))
    return np.pad(spots, ((0, 0), (0, count - spots.shape[1])))


def _distance(a: np.ndarray, b: np.ndarray) -> float:
    """A lower bound for the distance of two intervals, from the boxes around their coordinates."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(np.sqrt((gap ** 2).sum()))


def join_intervals(a: np.ndarray, b: np.ndarray, spots_a: np.ndarray, spots_b: np.ndarray, threshold: float,
                   same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in a, in b) of all pairs with cosine ``threshold`` or more; each pair once if a is b.

    Halves intervals in grid order and skips halves that are provably too far apart.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9

    def visit(i: int, j: int, k: int, m: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if i == j or k == m or same and m <= i or _distance(spots_a[i:j], spots_b[k:m]) > reach:
            return
        if max(j - i, m - k) <= _LEAF:
            at, to = np.nonzero(a[i:j] @ b[k:m].T >= threshold)
            at, to = at + i, to + k
            if same:
                at, to = at[at < to], to[at < to]
            if len(at):
                yield at, to
        elif j - i >= m - k:
            half = (i + j) // 2
            yield from visit(i, half, k, m)
            yield from visit(half, j, k, m)
        else:
            half = (k + m) // 2
            yield from visit(i, j, k, half)
            yield from visit(i, j, half, m)

    yield from visit(0, len(a), 0, len(b))


def _local_components(nodes: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position that links reach from each position."""
    at, to = (np.concatenate(x) for x in zip(*pairs))
    label = np.arange(nodes)
    while True:
        low = np.minimum(label[at], label[to])
        new = label.copy()
        np.minimum.at(new, at, low)
        np.minimum.at(new, to, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def cosine_links(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", interval: int = 512, dimensions: int = 4,
                 sample_rows: int = 5_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row: links are cosines of ``threshold`` or more at equal labels.

    Equal vectors are joined once and counted as often as they occur.  Distinct
    vectors are sorted by label and by the cells, as wide as the largest distance
    that links, of their coordinates on the ``dimensions`` leading principal
    directions.  The sorted sequence is stored in intervals of ``interval``
    vectors; pairs of intervals whose boxes are near enough are joined, in any
    number of tasks.  The directions come from about ``sample_rows`` vectors; they
    only decide how much can be skipped.

    Rows with a null label, and vectors that are null, empty, zero or hold null
    or non-finite components, link with nothing.  Vectors of different sizes
    don't link.  Rows that repeat an id are one vertex of the link graph.
    """
    own = F.col("embedding")
    hashes = [F.xxhash64(F.lit(seed), own).alias(f"h{seed}") for seed in (1, 2)]
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("embedding"))
    usable = F.expr("label is not null and size(embedding) > 0 and exists(embedding, x -> x != 0) and "
                    "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = F.coalesce(usable, F.lit(False))
    rows = rows.select("vec_id", "label", F.when(usable, own).alias("embedding")).withColumn("size", F.size("embedding"))
    rows = materialize(rows.select("*", *hashes))
    equal = [*_GROUP, "h1", "h2"]
    distinct = materialize(rows.where("embedding is not null and vec_id is not null").groupBy(*equal).agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding")))
    sample = bounded_sample(distinct.select("rep", "embedding"), "rep", sample_rows).collect()
    directions = leading_directions([r.embedding for r in sample], dimensions)
    width = float(np.sqrt(max(1e-6, 2 - 2 * threshold)))
    cells = [f"c{k}" for k in range(dimensions)]

    def place(vectors: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(vectors), dimensions), np.int32)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            unit = unit_rows(np.stack(vectors.iloc[at].to_list()))
            out[at] = np.floor(_project(unit, directions, dimensions) / width)
        return pd.DataFrame(out, columns=cells)

    cell = F.pandas_udf(place, ", ".join(f"{c} int" for c in cells))("embedding")
    order = [*_GROUP, *cells, "rep"]
    placed = distinct.withColumn("cell", cell).select(*_GROUP, "cell.*", "rep", "copies", "embedding")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, rest = TaskContext.get().partitionId(), 0, None
        for frame in _with_end(frames):
            held = rest if frame is None else frame if rest is None else pd.concat([rest, frame])
            rest = None
            if held is None:
                continue
            groups = [g for _, g in held.groupby(_GROUP, sort=False)]
            if frame is not None:
                keep = len(groups[-1]) % interval or interval
                rest, groups[-1] = groups[-1].iloc[-keep:], groups[-1].iloc[:-keep]
            out = []
            for group in groups:
                for start in range(0, len(group), interval):
                    part = group.iloc[start:start + interval]
                    x = np.stack(part["embedding"].to_list()).astype(np.float64)
                    spots = _project(unit_rows(x), directions, dimensions)
                    out.append((part["label"].iloc[0], int(part["size"].iloc[0]), (task << 32) + number,
                                part["rep"].to_numpy("<i8").tobytes(), part["copies"].to_numpy("<i8").tobytes(),
                                x.tobytes(), spots.min(0).tolist(), spots.max(0).tolist()))
                    number += 1
            yield pd.DataFrame(out, columns=["label", "size", "block", "reps", "copies", "data", "low", "high"])

    kind = dict(rows.dtypes)["label"]
    blocks = materialize(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        cut, f"label {kind}, size int, block long, reps binary, copies binary, data binary, "
             "low array<double>, high array<double>"))

    # Boxes that are within reach in the first direction share a slice of it.
    slices = f"sequence(int(floor(low[0] / {width})), int(floor(high[0] / {width})) + {{}})"
    box = blocks.select(*_GROUP, "block", "low", "high")
    left = box.select(*_GROUP, "block", "low", "high", F.explode(F.expr(slices.format(1))).alias("slice"))
    right = box.select(*_GROUP, F.col("block").alias("other"), F.col("low").alias("low2"), F.col("high").alias("high2"),
                       F.explode(F.expr(slices.format(1))).alias("slice"))
    gap = ("aggregate(zip_with(zip_with(low, high2, (x, y) -> x - y), zip_with(low2, high, (x, y) -> x - y), "
           "(x, y) -> greatest(x, y, 0D)), 0D, (s, g) -> s + g * g)")
    pairs = (left.join(right, [*_GROUP, "slice"]).where("block <= other")
                 .where(F.expr(gap) <= width ** 2 + 1e-9).select("block", "other").distinct())
    data = blocks.select("block", "size", "reps", "copies", "data")
    second = data.select(*(F.col(c).alias(f"{c}2") for c in data.columns))
    work = pairs.join(data, "block").join(second, F.expr("other = block2"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples(index=False):
                same = r.block == r.other
                a = unit_rows(np.frombuffer(r.data).reshape(-1, r.size))
                b = a if same else unit_rows(np.frombuffer(r.data2).reshape(-1, r.size2))
                pairs = list(join_intervals(a, b, _project(a, directions, dimensions),
                                            _project(b, directions, dimensions), threshold, same))
                if not pairs:
                    continue
                shift = 0 if same else len(a)
                reps = np.frombuffer(r.reps if same else r.reps + r.reps2, "<i8")
                copies = np.frombuffer(r.copies if same else r.copies + r.copies2, "<i8")
                pairs = [(at, to + shift) for at, to in pairs]
                links = np.zeros(len(reps))
                for at, to in pairs:
                    links += np.bincount(at, copies[to], len(reps)) + np.bincount(to, copies[at], len(reps))
                hub = reps[_local_components(len(reps), pairs)]
                linked = np.flatnonzero(links)
                yield pd.DataFrame({"rep": reps[linked], "links": links[linked].astype(np.int64), "hub": hub[linked]})

    found = materialize(work.select("block", "other", "size", "size2", "reps", "reps2", "copies", "copies2", "data", "data2")
                            .mapInPandas(compare, "rep long, links long, hub long"))
    parts = connected_components(found.select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    about = (distinct.select(*equal, "rep", "copies").join(links, "rep", "left")
                     .join(parts, F.expr("rep = node"), "left")
                     .select(*equal, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "rep").alias("component_id")))
    out = rows.select("vec_id", *equal).join(about, equal, "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.col("vec_id").eqNullSafe(component).alias("kept"))


def _with_end(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from frames
    yield None
