"""Raw documents to training batches, stage by stage.

Each stage takes the documents that the stage before it left, and all but the
last return the columns of ``documents``.  ``run`` writes every stage's result
to the shared folder before the next one reads it, so a lost executor never
costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.llm.decontamination import without_leaks
from somnia.llm.jobs import benchmark_items, corpus_table, quality_model
from somnia.llm.line_dedup import drop_repeated_lines
from somnia.llm.near_duplicates import keep_one_per_class
from somnia.llm.packing import pack_batches
from somnia.llm.quality import keep_good_documents
from somnia.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_documents(docs, quality_model(docs, corpus_table(spark, sf_dir, "labels")))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents repeat, and measure the texts anew."""
    lean = drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return lean.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return keep_one_per_class(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, benchmark_items(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a training batch."""
    return pack_batches(docs)


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
