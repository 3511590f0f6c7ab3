"""Split properties: reproducible, disjoint, exhaustive, exact where promised."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from somnia.operators import splits as S


def md5_h(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def test_keyed_split_matches_python_and_ignores_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r.k: (r.h, r.side) for r in S.keyed_split(df, "k").collect()}
    b = {r.k: (r.h, r.side) for r in S.keyed_split(df.repartition(7, "k"), "k").collect()}
    assert a == b
    for k in (0, 1, 17, 1999):
        h = md5_h(42, k)
        assert a[k] == (h, "train" if h < 3435973836 else "test")


def test_exact_split_takes_exactly_k_smallest(spark):
    # Repeated keys and a null key: sides follow the key, null keys go to test.
    rows = [(k % 997,) for k in range(3000)] + [(None,)]
    df = spark.createDataFrame(rows, "k long")
    out = S.exact_split(df, "k").collect()
    sides = {}
    for r in out:
        if r.k is not None:
            assert sides.setdefault(r.k, r.side) == r.side
    n = 997
    k = round(0.8 * n)
    assert sum(1 for s in sides.values() if s == "train") == k
    ranked = sorted(range(n), key=lambda x: (md5_h(42, x), x))
    assert {x for x in ranked[:k]} == {x for x, s in sides.items() if s == "train"}
    assert len(out) == len(rows)
    again = {r.k: r.side for r in S.exact_split(df.repartition(5), "k").collect() if r.k is not None}
    assert again == sides


def test_exact_split_rounds_half_to_even(spark):
    assert S.round_half_even(0.8 * 5 / 2 * 1.25) == 2  # 2.5 -> 2
    assert S.round_half_even(3.5) == 4
    df = spark.range(0, 5).withColumnRenamed("id", "k")
    sides = [r.side for r in S.exact_split(df, "k", share=0.5).collect()]
    assert sides.count("train") == 2


def test_random_split_is_disjoint_and_covers(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k").repartition(4)
    out = S.random_split(df, (0.8, 0.2), 42)
    keys = [r.k for r in out.collect()]
    assert sorted(keys) == list(range(5000))
    n_train = out.where(F.col("side") == "train").count()
    assert abs(n_train - 4000) <= 4 * (0.16 * 5000) ** 0.5 + 1
