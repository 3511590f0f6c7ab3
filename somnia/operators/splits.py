"""Reproducible train/test splits.

* ``keyed_split`` - a seeded hash of a key against a cut: map-only, the same
  for any partitioning or row order, and shared by every row of a key.
* ``random_split`` - Spark's seeded ``randomSplit``, as a plain script does.
* ``exact_split`` - exactly ``k = round(share * n)`` keys, the k smallest
  ``(hash, key)`` pairs.  The k-th pair is found from bounded histograms, then
  the side is a plain comparison: no global sort, no single-task window.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnia.functions.hashing import seeded_hash32, share_threshold

TRAIN, TEST = "train", "test"

# Width of each histogram level: 2^16 buckets, so each collected histogram has
# at most 65,536 rows whatever the data size.
_LEVEL_BITS = 16


def keyed_split(df: DataFrame, key: str, seed: int = 42, share: float = 0.8) -> DataFrame:
    """Add ``h`` and ``side`` from a seeded hash of ``key``; map-only."""
    h = seeded_hash32(seed, F.col(key))
    return df.withColumn("h", h).withColumn(
        "side", F.when(F.col("h") < F.lit(share_threshold(share)), F.lit(TRAIN)).otherwise(F.lit(TEST))
    )


def random_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42) -> DataFrame:
    """Tag rows 'train' or 'test' with Spark's seeded ``randomSplit``.

    Sizes are approximate.  ``randomSplit`` sorts each partition before
    sampling, so the same seed and partitioning give the same sides.
    """
    train, test = df.randomSplit(list(weights), seed=seed)
    return train.withColumn("side", F.lit(TRAIN)).unionByName(test.withColumn("side", F.lit(TEST)))


def round_half_even(x: float) -> int:
    """Python's rounding of a share of a count (halves to even)."""
    return int(round(x))


def _kth_smallest(keys: DataFrame, k: int) -> tuple[int, int] | None:
    """The k-th smallest ``(h, key)`` pair of a DataFrame of distinct ``(h, key)``.

    Level one counts keys per top-16-bit bucket of h; level two counts keys
    per full h inside the boundary bucket; the last step orders the few keys
    that share the boundary h.  Every collected result is bounded by 2^16
    rows, independent of the data size.
    """
    if k <= 0:
        return None
    top = (
        keys.groupBy(F.shiftright("h", _LEVEL_BITS).alias("b"))
        .count()
        .orderBy("b")
        .collect()
    )
    seen = 0
    bucket = None
    for row in top:
        if seen + row["count"] >= k:
            bucket = row["b"]
            break
        seen += row["count"]
    if bucket is None:
        return None
    inner = (
        keys.where(F.shiftright("h", _LEVEL_BITS) == bucket)
        .groupBy("h")
        .count()
        .orderBy("h")
        .collect()
    )
    hk = None
    for row in inner:
        if seen + row["count"] >= k:
            hk = row["h"]
            break
        seen += row["count"]
    rank = k - seen
    last = (
        keys.where(F.col("h") == hk)
        .orderBy("key")
        .limit(rank)
        .agg(F.max("key").alias("key"))
        .collect()[0]["key"]
    )
    return int(hk), int(last)


def exact_split(df: DataFrame, key: str, seed: int = 42, share: float = 0.8) -> DataFrame:
    """Tag every row with the side of its key: exactly ``round(share * n)`` distinct keys train.

    The distinct ``(h, key)`` set is persisted while the boundary pair is
    found, then released; the side of a row is ``(h, key) <= boundary``.
    """
    h = seeded_hash32(seed, F.col(key))
    keys = df.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
    keys = keys.withColumn("h", seeded_hash32(seed, F.col("key"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = keys.count()
        k = round_half_even(share * n)
        boundary = _kth_smallest(keys, k)
    finally:
        keys.unpersist()
    if boundary is None:
        side = F.lit(TEST)
    else:
        hk, kk = boundary
        in_train = (h < F.lit(hk)) | ((h == F.lit(hk)) & (F.col(key) <= F.lit(kk)))
        side = F.when(in_train, F.lit(TRAIN)).otherwise(F.lit(TEST))
    return df.withColumn("side", side)
