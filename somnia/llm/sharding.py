"""Shards of bounded size by extendible hashing.

Every row has a hash key; a shard is a prefix of its bits.  Only shards over
the byte limit are split, each on one more bit, so a new limit or new data
moves only the rows of the shards it overfills.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnia.session import stored

SHARD_BYTES = 16 << 20
KEY_BITS = 62
# Bits looked at in one pass over the rows of oversized shards.
PASS_BITS = 6


def hash_key() -> Column:
    """62 key bits: 31 of the document id, then 31 of the row's place, which part rows that repeat an id."""
    half = (1 << 31) - 1
    first = F.xxhash64(F.col("doc_id")).bitwiseAND(half)
    return F.shiftleft(first, 31).bitwiseOR(F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(half))


def shard_directory(rows: DataFrame, max_bytes: int) -> list[tuple[int, int, int]]:
    """``(first key, depth, bytes)`` of every shard, in order of their keys.

    ``rows`` has ``key`` and ``n_bytes``.  One entry per shard reaches the
    driver, never one per row.
    """
    done: list[tuple[int, int, int]] = []
    whole = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0)), F.count(F.lit(1))).first()
    opened = {0: (int(whole[0]), int(whole[1]))}
    depth = 0
    while opened:
        too_large = {p for p, (size, n) in opened.items() if size > max_bytes and n > 1 and depth < KEY_BITS}
        done += [(p << (KEY_BITS - depth), depth, size) for p, (size, n) in opened.items() if p not in too_large]
        if not too_large:
            break
        bits = min(PASS_BITS, KEY_BITS - depth)
        frame = rows.sparkSession.createDataFrame([(p,) for p in too_large], "parent long")
        cells = (
            rows.withColumn("parent", F.shiftright("key", KEY_BITS - depth))
            .join(frame, "parent", "left_semi")
            .groupBy(F.shiftright("key", KEY_BITS - depth - bits).alias("cell"))
            .agg(F.sum("n_bytes").alias("size"), F.count(F.lit(1)).alias("n"))
            .collect()
        )
        levels = [{int(r["cell"]): (int(r["size"]), int(r["n"])) for r in cells}]
        for _ in range(bits - 1):
            above: dict[int, tuple[int, int]] = {}
            for p, (size, n) in levels[0].items():
                other = above.get(p >> 1, (0, 0))
                above[p >> 1] = (other[0] + size, other[1] + n)
            levels.insert(0, above)
        alive = too_large
        for level in levels[:-1]:
            depth += 1
            children = {p: v for p, v in level.items() if p >> 1 in alive}
            alive = {p for p, (size, n) in children.items() if size > max_bytes and n > 1}
            done += [(p << (KEY_BITS - depth), depth, size) for p, (size, _) in children.items() if p not in alive]
        depth += 1
        opened = {p: v for p, v in levels[-1].items() if p >> 1 in alive}
    return sorted(done)


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every row of ``docs`` with ``shard``, ``shard_bytes`` and ``n_bytes``.

    ``shard`` spells the shard's hash bits; ``n_bytes`` is the size of the
    text in UTF-8, 0 for null.  A shard exceeds ``max_bytes`` only when it
    holds a single text that does.  Columns of ``docs`` that carry one of the
    three names are replaced.  Rows without an id, and rows that repeat one,
    are spread like all others.  An empty table gives an empty result.

    A row's place can change each time ``docs`` is computed, so the rows are
    stored with their keys before shards are sized.
    """
    added = ("shard", "shard_bytes", "n_bytes")
    size = F.coalesce(F.octet_length(docs["text"]), F.lit(0)).cast("long")
    own = [docs[c] for c in docs.columns if c not in added]
    keyed = stored(docs.select(F.struct(*own).alias("doc"), size.alias("n_bytes"), hash_key().alias("key")), "keyed-documents")
    directory = shard_directory(keyed.select("n_bytes", "key"), max_bytes)
    starts = np.array([key for key, _, _ in directory], np.int64)
    names = pa.array([f"{key >> (KEY_BITS - depth):0{depth}b}" if depth else "-" for key, depth, _ in directory], pa.string())
    sizes = pa.array([size for _, _, size in directory], pa.int64())

    @F.arrow_udf("struct<shard: string, shard_bytes: long>")
    def place(keys: pa.Array) -> pa.Array:
        at = pa.array(np.searchsorted(starts, keys.to_numpy(zero_copy_only=False), side="right") - 1)
        return pa.StructArray.from_arrays([names.take(at), sizes.take(at)], ["shard", "shard_bytes"])

    placed = keyed.select("doc", "n_bytes", place("key").alias("shard"))
    return placed.select("doc.*", "shard.shard", "shard.shard_bytes", "n_bytes")


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write one folder ``shard=<bits>`` per shard, each from one task that holds at most ``max_bytes`` of text."""
    assign_shards(docs, max_bytes).repartition("shard").write.partitionBy("shard").parquet(path)
