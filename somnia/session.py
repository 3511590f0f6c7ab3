"""Session helpers: where jobs keep their outputs, and the settings they expect.

Jobs that write (CSV reports, saved models, stream sinks and checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``: a
shared location every executor can reach.  Only a local-mode session with no
such setting gets a private folder, which is how tests run.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, taken from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh private folder, set
    on the session so later calls agree.  A cluster session without it is an
    error: a machine-local folder would not be visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="somnia-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root (not yet created)."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared root and read it back.

    The result has no lineage: executors lost later cost a re-read of files,
    never a repeat of the work, and each use reads the same rows.  Joins with
    it can have a hot key's partition split, which a side that ends in an
    aggregation prevents.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def artifact_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable folder for artifacts derived from the tables in ``data_dir``.

    The path depends on the data folder and on the files of its survey table
    (count, total size, newest modification time), so a job that reuses a
    saved model or report never reuses one built from other data.  The files
    are listed through Spark, on any file system, without reading them.
    """
    survey = data_dir.rstrip("/") + "/health_survey.parquet"
    stamp = f"{data_dir}|{table_fingerprint(spark, survey)}"
    digest = hashlib.sha1(stamp.encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/artifacts/{digest}/{name}"


def table_fingerprint(spark: SparkSession, path: str) -> str:
    """``files|bytes|newest modification`` of the data files under ``path``; empty when missing.

    Only the file listing is read (the binary-file source reads a file's
    content only when that column is selected).
    """
    from pyspark.errors import AnalysisException
    from pyspark.sql import functions as F

    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(path)
        )
        row = files.agg(
            F.count(F.lit(1)).alias("n"), F.sum("length").alias("size"), F.max("modificationTime").alias("newest")
        ).first()
    except AnalysisException:
        return ""
    return f"{row['n']}|{row['size']}|{row['newest']}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Spark's own reader."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False
