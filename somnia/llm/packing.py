"""Batches of similar length: bucket boundaries with the least padding, then token budgets.

A dynamic programme over the histogram of all text lengths chooses the bucket
boundaries.  Inside a bucket every text is padded to the boundary, and batches
are filled up to the token budget.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from somnia.llm.tables import unused_name
from somnia.llm.text import WORDS_AND_MARKS, hashed_words

BUCKETS = 16
BATCH_TOKENS = 65_536
# Lengths keep this many leading bits in the histogram: exact up to 4,096
# tokens, rounded up by less than 0.05 % beyond, and never over 100,000 cells.
LENGTH_BITS = 12
# Texts numbered together in one task.
GROUP = 100_000


def token_count(text: Column, tokenizer: str | None = None) -> Column:
    """The number of tokens of a whole text; 0 for null.

    Without a tokenizer, words and runs of punctuation count.  ``tokenizer`` is
    the path of a tokenizer in JSON form; it is read once here and sent to the
    executors with the job.
    """
    spec = Path(tokenizer).read_text(encoding="utf-8") if tokenizer else None

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        if spec is None:
            return pa.array([n for _, _, bounds in hashed_words(column, WORDS_AND_MARKS, fold=False) for n in np.diff(bounds)], pa.int64())
        from tokenizers import Tokenizer

        coder = Tokenizer.from_str(spec)
        return pa.array([len(coder.encode(x or "", add_special_tokens=False).ids) for x in column.to_pylist()], pa.int64())

    return count(text)


def rounded_length(n: Column) -> Column:
    """The length rounded up to its ``LENGTH_BITS`` leading bits."""
    unit = F.pow(F.lit(2), F.greatest(F.length(F.bin(n)) - LENGTH_BITS, F.lit(0))).cast("long")
    return (F.ceil(n / unit) * unit).cast("long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The boundaries, a subset of the sorted ``lengths``, that pad the least.

    ``cost[j]`` is the padded size of the texts up to length j.  The best start
    of the last bucket never moves left as j grows, so each layer is solved by
    halving: n log n steps instead of n squared.
    """
    n = len(lengths)
    if n == 0:
        return []
    lengths = lengths.astype(np.float64)
    before = np.concatenate([[0.0], np.cumsum(counts, dtype=np.float64)])
    cost = lengths * before[1:]
    starts = []
    for _ in range(min(buckets, n) - 1):
        earlier = np.concatenate([[0.0], cost[:-1]])
        cost, start = np.zeros(n), np.zeros(n, np.int64)
        todo = [(0, n - 1, 0, n - 1)]
        while todo:
            lo, hi, first, last = todo.pop()
            mid = (lo + hi) // 2
            i = np.arange(first, min(mid, last) + 1)
            padded = earlier[i] + lengths[mid] * (before[mid + 1] - before[i])
            at = int(padded.argmin())
            cost[mid], start[mid] = padded[at], i[at]
            if lo < mid:
                todo.append((lo, mid - 1, first, int(i[at])))
            if mid < hi:
                todo.append((mid + 1, hi, int(i[at]), last))
        starts.append(start)
    found, j = [], n - 1
    for start in [*reversed(starts), np.zeros(n, np.int64)]:
        found.append(int(lengths[j]))
        j = int(start[j]) - 1
        if j < 0:
            break
    return found[::-1]


def pack_batches(
    docs: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, tokenizer: str | None = None
) -> DataFrame:
    """Every row of ``docs`` with ``n_tokens``, ``padded_tokens`` and ``batch``.

    ``padded_tokens`` is the boundary of the text's bucket, and a batch of m
    texts takes m times that, at most ``batch_tokens``; a longer text is a
    batch of its own.  Null and empty texts have no tokens and share batches
    with the shortest texts.  Columns of ``docs`` that carry one of the three
    names are replaced.  An empty table gives an empty result.
    """
    added = ("n_tokens", "padded_tokens", "batch")
    own = [docs[c] for c in docs.columns if c not in added]
    counted = docs.select(*own, token_count(docs["text"], tokenizer).alias("n_tokens"))
    cells = counted.groupBy(rounded_length(F.col("n_tokens")).alias("length")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    cells = cells.sort_values("length")
    lengths, counts = cells["length"].to_numpy(np.int64), cells["n"].to_numpy(np.int64)
    bounds = best_boundaries(lengths, counts, buckets) or [0]
    held = np.add.reduceat(counts, np.searchsorted(lengths, [-1, *bounds[:-1]], side="right")) if len(counts) else [0]
    bucket = F.lit(len(bounds) - 1)
    for i in reversed(range(len(bounds) - 1)):
        bucket = F.when(F.col("n_tokens") <= bounds[i], F.lit(i)).otherwise(bucket)

    def of_bucket(values) -> Column:
        return F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col(bucket_name) + 1)

    bucket_name, group_name = unused_name(counted, "_bucket"), unused_name(counted, "_group")
    groups = of_bucket(-(-int(n) // GROUP) or 1 for n in held)
    places = counted.withColumn(bucket_name, bucket).withColumn(group_name, F.pmod(F.xxhash64("doc_id", "n_tokens"), groups))
    number = F.row_number().over(Window.partitionBy(bucket_name, group_name).orderBy("n_tokens", "doc_id")) - 1
    batch = F.floor(number / of_bucket(max(1, batch_tokens // max(b, 1)) for b in bounds))
    return places.select(
        *[c for c in docs.columns if c not in added],
        "n_tokens",
        of_bucket(bounds).cast("long").alias("padded_tokens"),
        F.concat_ws("-", bucket_name, group_name, batch).alias("batch"),
    )
