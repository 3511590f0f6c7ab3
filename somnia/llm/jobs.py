"""The jobs over a data folder, each a function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.llm.decontamination import benchmark_leaks
from somnia.llm.line_dedup import drop_repeated_lines
from somnia.llm.main_text import fit_block_classifier, main_text
from somnia.llm.near_duplicates import near_duplicate_classes
from somnia.llm.packing import pack_batches
from somnia.llm.quality import QualityModel, fit_quality_model
from somnia.llm.secret_scan import fit_secret_network, labelled_findings, secret_findings
from somnia.llm.sharding import assign_shards
from somnia.llm.toxicity import fit_toxicity_model
from somnia.llm.url_filter import judge_urls
from somnia.llm.vector_search import exact_top_k
from somnia.sources.tables import table_path

# Hosts and paths with a fixed verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The quality model of a corpus, fitted on the labels that are not held out."""
    return fit_quality_model(docs, labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label")))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark texts as questions and answers: the last quarter of the words is the answer."""
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != "")
    items = corpus_table(spark, data_dir, "benchmark").select("item_id", words.alias("words"))
    cut = F.size("words") - F.greatest(F.floor(F.size("words") / 4), F.lit(1)).cast("int")
    return items.where("size(words) > 0").select(
        "item_id",
        F.array_join(F.slice("words", F.lit(1), cut), " ").alias("question"),
        F.array_join(F.slice("words", cut + 1, F.size("words")), " ").alias("answer"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out."""
    docs = corpus_table(spark, data_dir, "documents")
    model = quality_model(docs, corpus_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training batch of every document."""
    return pack_batches(corpus_table(spark, data_dir, "documents")).select("doc_id", "n_tokens", "padded_tokens", "batch")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_leaks(corpus_table(spark, data_dir, "documents"), benchmark_items(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after line deduplication, and a digest of each remaining text."""
    return drop_repeated_lines(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its address.

    An address ends in the id of the document that the page shows; pages of
    low-quality documents are the bad ones to learn from.
    """
    pages = corpus_table(spark, data_dir, "pages")
    labels = corpus_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("bad"))
    shown = pages.select("page_id", F.regexp_extract("url", r"/([0-9]{1,18})(?:[/.?#]|$)", 1).try_cast("long").alias("doc_id"))
    return judge_urls(pages, shown.join(labels, "doc_id").select("page_id", "bad"), URL_RULES)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document, counted and listed by kind and place."""
    docs = corpus_table(spark, data_dir, "documents")
    network = fit_secret_network(*labelled_findings(docs))
    found = docs.select("doc_id", secret_findings(F.col("text"), network).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    base = F.filter("found", lambda f: f["kind"] != "model")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = corpus_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text(F.col("html"), fit_block_classifier(pages)).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(corpus_table(spark, data_dir, "documents")).select("doc_id", "shard", "shard_bytes", "n_bytes")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out: a fixed fifth of all documents."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_toxicity_model(docs, labels.where(~apart).select("doc_id", F.col("toxic").alias("label")))
    scored = docs.select("doc_id", apart.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
