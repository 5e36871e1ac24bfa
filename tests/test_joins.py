"""The key-spine full outer join against a brute-force product, on built rows."""

from __future__ import annotations

from collections import Counter
from itertools import product

from harborline.operators.joins import outer_product


def _brute(tables, key_index=0):
    """Row-by-row product per key; NULL keys never match; missing tables give one NULL side."""
    widths = [len(t[0]) - 1 for t in tables]
    keys = {r[0] for t in tables for r in t if r[0] is not None}
    out = []
    for k in keys:
        sides = []
        for t, w in zip(tables, widths):
            rows = [r[1:] for r in t if r[0] == k]
            sides.append(rows or [(None,) * w])
        for combo in product(*sides):
            out.append((k, *[v for part in combo for v in part]))
    for i, t in enumerate(tables):
        for r in t:
            if r[0] is None:
                pads = [(None,) * w for w in widths]
                pads[i] = r[1:]
                out.append((None, *[v for part in pads for v in part]))
    return Counter(out)


def test_outer_product_matches_brute_force(spark):
    # Built rows: repeated keys, repeated rows, keys in one table only, NULL keys and a hot key.
    a = [(1, "a1"), (1, "a1"), (2, "a2"), (None, "a-null"), (None, "a-null"), (5, "a5")]
    b = [(1, "b1"), (3, "b3"), (None, "b-null"), (5, None)]
    c = [(1, "c1"), (1, "c2"), (2, "c3"), (4, "c4"), (None, "c-null")] + [(7, f"hot{i % 3}") for i in range(40)]
    frames = [spark.createDataFrame(a, "identifier bigint, a string"),
              spark.createDataFrame(b, "identifier bigint, b string"),
              spark.createDataFrame(c, "identifier bigint, c string")]
    got = Counter(tuple(r) for r in outer_product(frames).collect())
    assert got == _brute([a, b, c])


def test_outer_product_with_empty_input(spark):
    a = [(1, "a1"), (None, "x")]
    frames = [spark.createDataFrame(a, "identifier bigint, a string"),
              spark.createDataFrame([], "identifier bigint, b string")]
    got = Counter(tuple(r) for r in outer_product(frames).collect())
    assert got == Counter({(1, "a1", None): 1, (None, "x", None): 1})


def test_outer_product_plan_has_no_cartesian_product(spark):
    a = spark.createDataFrame([(1, "x")], "identifier bigint, a string")
    b = spark.createDataFrame([(1, "y")], "identifier bigint, b string")
    plan = outer_product([a, b])._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_hot_keys_are_salted_and_stay_exact(spark):
    # Built rows: key 7 holds most of the big input and is split into several salts.
    a = [(7, "a7"), (7, "a7b"), (1, "a1"), (None, "a-null")]
    c = [(7, f"hot{i}") for i in range(60)] + [(1, "c1"), (2, "c2"), (None, "c-null")]
    frames = [spark.createDataFrame(a, "identifier bigint, a string"),
              spark.createDataFrame(c, "identifier bigint, c string")]
    joined = outer_product(frames, hot_key_rows=10)
    assert Counter(tuple(r) for r in joined.collect()) == _brute([a, c])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and "CartesianProduct" not in plan


def test_skew_join_splits_hot_keys_exactly(spark):
    from harborline.operators.joins import hot_keys, skew_join

    # Built rows: key 1 is hot on the big side, key 3 has no partner, NULL keys never match.
    big = [(1, f"b{i}") for i in range(50)] + [(2, "b2"), (3, "b3"), (None, "bn")]
    small = [(1, "s1"), (1, "s1x"), (2, "s2"), (None, "sn")]
    bdf = spark.createDataFrame(big, "k bigint, b string")
    sdf = spark.createDataFrame(small, "k bigint, s string")
    hot = hot_keys(bdf, ["k"], hot_key_rows=5)
    assert [tuple(r) for r in hot.collect()] == [(1, 10)]
    for how in ("inner", "left"):
        got = Counter(tuple(r) for r in skew_join(bdf, sdf, ["k"], how, hot).collect())
        want = Counter(tuple(r) for r in bdf.join(sdf, ["k"], how).collect())
        assert got == want, how
    assert hot_keys(bdf, ["k"], hot_key_rows=1000) is None


def test_hot_keys_of_every_input_are_salted_and_stay_exact(spark):
    # Built rows: key 7 is hot in the first input, key 8 in the second, key 9 in the last.
    a = [(7, f"a{i}") for i in range(30)] + [(8, "a8"), (1, "a1"), (None, "a-null")]
    b = [(8, f"b{i}") for i in range(25)] + [(7, "b7"), (7, "b7x"), (2, "b2"), (None, "b-null")]
    c = [(9, f"c{i}") for i in range(40)] + [(7, "c7"), (1, "c1"), (None, "c-null")]
    frames = [spark.createDataFrame(a, "identifier bigint, a string"),
              spark.createDataFrame(b, "identifier bigint, b string"),
              spark.createDataFrame(c, "identifier bigint, c string")]
    joined = outer_product(frames, hot_key_rows=10)
    assert Counter(tuple(r) for r in joined.collect()) == _brute([a, b, c])


def test_rows_without_key_survive_a_changed_recomputation(spark):
    """Sums of fractions may end in other digits each time they are computed."""
    import numpy as np
    import pyarrow as pa

    def shaken(batches):
        for b in batches:
            noise = np.random.default_rng().normal(size=b.num_rows) * 1e-9
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(b.column(1).to_numpy() + noise)], ["identifier", "w"])

    rows = [(None if i % 3 else i // 10, float(i)) for i in range(300)]
    left = spark.createDataFrame(rows, "identifier bigint, w double").mapInArrow(shaken, "identifier bigint, w double")
    right = spark.createDataFrame([(i, i) for i in range(0, 40, 2)] * 12, "identifier bigint, n int")
    for limit in (5, 100_000):
        got = outer_product([left, right], hot_key_rows=limit).collect()
        assert sorted(round(r.w) for r in got if r.identifier is None) == [i for i in range(300) if i % 3]
        pairs = Counter(r.identifier for r in got if r.identifier is not None)
        own = Counter(i // 10 for i in range(0, 300, 3))
        assert pairs == {k: max(own[k], 1) * (12 if k % 2 == 0 and k < 40 else 1) for k in {*own, *range(0, 40, 2)}}


def test_slices_of_a_hot_key_stay_near_the_row_target(spark):
    from harborline.operators.joins import hot_keys

    rows = spark.createDataFrame([(1, i) for i in range(1000)] + [(2, 0)], "k int, v int")
    assert [tuple(r) for r in hot_keys(rows, ["k"], hot_key_rows=50).collect()] == [(1, 20)]
