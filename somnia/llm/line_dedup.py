"""Remove lines that repeat across documents, with levelled sorted runs of line hashes.

Only DataFrame functions: texts are split, hashed, compared and joined again
inside the JVM.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.session import fresh_folder, stored

LEAST_LENGTH = 20
LEAST_DOCUMENTS = 3
BATCHES = 4


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What equal lines have in common: ASCII white space around and ASCII case do not count."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    )


def hashed_lines(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id, position, k1, k2`` of every line whose key is long enough; k1 and k2 hash the key to 128 bits."""
    lines = docs.select("doc_id", F.posexplode(split_lines(F.col("text"))).alias("position", "line"))
    keys = lines.select("doc_id", "position", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= least_length)
    return keys.select("doc_id", "position", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"))


@dataclass
class LineRuns:
    """Counts of line keys in sorted runs, merged level by level.

    Every batch adds one sorted run at level 0.  When a level holds ``fanout``
    runs, they are merged into one run of the next level, so a key is rewritten
    once per level and a lookup merges few runs.  A run has one row per key:
    the number of documents holding it and the largest id among them.
    """

    spark: SparkSession
    fanout: int = 4
    levels: list[list[str]] = field(default_factory=list)

    def _write(self, run: DataFrame, level: int) -> None:
        path = fresh_folder(self.spark, f"line-run-{level}")
        run.repartition("k1").sortWithinPartitions("k1", "k2").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = [self.spark.read.schema("k1 long, k2 long, documents long, last long").parquet(p) for p in paths]
        return reduce(DataFrame.union, runs).groupBy("k1", "k2").agg(
            F.sum("documents").alias("documents"), F.max("last").alias("last")
        )

    def add(self, lines: DataFrame) -> None:
        """Add the hashed lines of new documents (each document in one batch only)."""
        per_document = lines.groupBy("k1", "k2", "doc_id").agg(F.lit(1).alias("one"))
        self._write(per_document.groupBy("k1", "k2").agg(F.count("one").alias("documents"), F.max("doc_id").alias("last")), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            self._write(self._merged(self.levels[level]), level + 1)
            self.levels[level] = []
            level += 1

    def repeated(self, least_documents: int) -> DataFrame:
        """The keys that at least so many of the added documents hold."""
        return self._merged([p for level in self.levels for p in level]).where(F.col("documents") >= least_documents)


def dropped_positions(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """``doc_id, dropped``: the positions of repeated lines that a later document keeps.

    The lines that this join does not match are the ones that stay.
    """
    keys = stored(repeated.select("k1", "k2", "last"), "repeated-lines")
    gone = lines.join(keys, ["k1", "k2"]).where("doc_id < last")
    return gone.groupBy("doc_id").agg(F.collect_list("position").alias("dropped"))


def drop_repeated_lines(
    docs: DataFrame,
    least_length: int = LEAST_LENGTH,
    least_documents: int = LEAST_DOCUMENTS,
    batches: int = BATCHES,
) -> DataFrame:
    """Every row of ``docs`` without its repeated lines, with ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``least_length`` characters and occurs in at
    least ``least_documents`` documents stays only in the document with the
    largest id, every time it occurs there.  All other lines stay in order.
    ``docs`` needs ``doc_id`` (long, unique) and ``text``.  ``n_lines`` counts
    the lines before dropping; columns of ``docs`` named like the two counts
    are replaced.  A null or empty text is one empty line.  Rows without an id
    keep all their lines and count for no other document.  Rows that repeat an
    id count as one document.  An empty table gives an empty result.
    """
    hashed = hashed_lines(docs.where("doc_id is not null"), least_length)
    lines = stored(hashed.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")), "lines")
    runs = LineRuns(docs.sparkSession)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    dropped = dropped_positions(lines, runs.repeated(least_documents))
    gone = dropped["dropped"]
    parts = split_lines(docs["text"])
    stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), gone)
    # Wrapped in an array of one, the lines are split once for a text and not once for every line that stays.
    kept = F.transform(F.array(parts), lambda lines: F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))
    text = F.when(gone.isNull(), F.coalesce(docs["text"], F.lit(""))).otherwise(F.get(kept, F.lit(0)))
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left").select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size(parts).cast("long").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_dropped"),
    )
