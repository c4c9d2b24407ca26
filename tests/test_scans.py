"""Blocked prefix scans against plain Python loops, across many block layouts."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.operators.scans import gap_integral, number_rows, running_count, running_max_before

rows_st = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40),
                             st.one_of(st.none(), st.integers(-5, 50))), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(rows_st, st.integers(1, 7))
def test_running_max_before(spark, rows, block):
    data = [(k, i, v) for i, (k, _, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, o long, v long")
    out = running_max_before(df, ["k"], "o", "v", F.floor(F.col("o") / block))
    got = {r.o: r.prior_max for r in out.collect()}
    for k, o, v in data:
        earlier = [w for kk, oo, w in data if kk == k and oo < o and w is not None]
        assert got[o] == (max(earlier) if earlier else None)


@settings(max_examples=12, deadline=None)
@given(rows_st, st.integers(1, 15))
def test_running_count(spark, rows, block):
    data = [(k, t, i) for i, (k, t, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t long, i long")
    out = running_count(df, ["k"], ["t", "i"], block_rows=block)
    got = {r.i: r.running_count for r in out.collect()}
    for k, t, i in data:
        assert got[i] == sum(1 for kk, tt, ii in data if kk == k and (tt, ii) <= (t, i))


@settings(max_examples=12, deadline=None)
@given(rows_st, st.integers(1, 15))
def test_gap_integral(spark, rows, block):
    data = [(k, t, i, float(v or 0)) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t long, i long, w double")
    out = gap_integral(df, ["k"], ["t", "i"], "t", F.col("w"), F.floor(F.col("t") / block))
    got = {r.i: r.integral for r in out.collect()}
    for k in {d[0] for d in data}:
        seq = sorted([d for d in data if d[0] == k], key=lambda d: (d[1], d[2]))
        total, prev = 0.0, None
        for _, t, i, w in seq:
            if prev is not None:
                total += w * (t - prev)
            prev = t
            assert abs(got[i] - total) < 1e-6


def test_number_rows_matches_sorted_order(spark):
    data = [(i % 7, f"n{(i * 37) % 11}", i) for i in range(200)]
    df = spark.createDataFrame(data, "a long, b string, id long").repartition(5)
    out = number_rows(df, [F.col("a").desc(), F.col("b"), F.col("id")])
    got = sorted((r.position, r.id) for r in out.collect())
    want = [d[2] for d in sorted(data, key=lambda d: (-d[0], d[1], d[2]))]
    assert [p for p, _ in got] == list(range(1, 201))
    assert [i for _, i in got] == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-3000, 3000)), min_size=1, max_size=25),
       st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-3000, 3000)), min_size=1, max_size=25),
       st.sampled_from([0, 1, 250, 1000]))
def test_interval_join_equals_all_pairs_within_bound(spark, left, right, within):
    from logweave.operators.joins import interval_join
    ldf = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(left)], "k string, tl long, li long")
    rdf = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(right)], "k string, tr long, ri long")
    got = sorted((r.li, r.ri) for r in interval_join(ldf, rdf, ["k"], "tl", "tr", within).collect())
    want = sorted((i, j) for i, (k1, t1) in enumerate(left) for j, (k2, t2) in enumerate(right)
                  if k1 == k2 and abs(t1 - t2) <= within)
    assert got == want
