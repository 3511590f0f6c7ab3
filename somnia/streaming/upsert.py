"""Keep a table of each person's latest logged prediction current as prediction rows arrive.

Each micro-batch reads the file list anew, reduces its rows of usable files to
one per person (map-side partial aggregation, so a heavy person never lands
whole in one task) and writes them as one run, ``runs/b=<batch>``.  A reader
takes the row with the largest ``(modified_at, file_path, line_no)`` over all
runs, so arrival order does not matter.  After ``MOST_RUNS`` runs they are
merged into one: a batch writes in proportion to its own rows, and the table is
rewritten only now and then.

Each batch also carries forward how many predictions every class name has had,
so a board of the classes needs the people's latest rows and one small table.

Rows whose file is not listed yet wait in ``waiting/b=<batch>`` and are tried
again with the next batch.  Every batch ends by writing its head, the list of
current runs.  All its folders are written with overwrite, so a batch replayed
after a failure replaces its own output, and until its head exists readers see
the state before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.operators import results as R
from somnia.session import path_exists
from somnia.sources.tables import PREDICTION_CELLS, PREDICTION_ROWS_SCHEMA

ORDER = ("modified_at", "file_path", "line_no")
PAYLOAD = tuple(c for c in PREDICTION_CELLS if c != "person_id")
TABLE_COLUMNS = ("person_id", "file_path", "line_no", "modified_at", *PAYLOAD)
TABLE_SCHEMA = "person_id long, file_path string, line_no int, modified_at timestamp, " + ", ".join(
    f"{c} string" for c in PAYLOAD
)
MOST_RUNS = 16


def keyed_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of usable files with their coerced id; rows without a usable id are dropped."""
    keyed = R.usable_rows(files, rows).withColumn("id", R.coerce_id(F.col("person_id")))
    return keyed.where(F.col("id") != -1)


def latest_of(rows: DataFrame) -> DataFrame:
    """One row per id: the largest ``(modified_at, file_path, line_no)``."""
    latest = R.latest_per_key(rows, "id", ORDER, PAYLOAD)
    return latest.select(F.col("id").alias("person_id"), *TABLE_COLUMNS[1:])


def committed_runs(spark: SparkSession, table: str, before: int | None = None) -> tuple[int, list[str]]:
    """The newest batch with a head (below ``before`` when given) and its runs; -1 and none at first."""
    if not path_exists(spark, f"{table}/heads"):
        return -1, []
    heads = spark.read.schema("run string, h long").parquet(f"{table}/heads")
    if before is not None:
        heads = heads.where(F.col("h") < before)
    newest = heads.agg(F.max("h").alias("h")).first()["h"]
    if newest is None:
        return -1, []
    return newest, sorted(r["run"] for r in heads.where(F.col("h") == newest).collect())


def read_runs(spark: SparkSession, table: str, runs: list[str]) -> DataFrame:
    """Each person's latest row over the given runs."""
    rows = spark.read.schema(TABLE_SCHEMA).parquet(*[f"{table}/{run}" for run in runs])
    return latest_of(rows.withColumnRenamed("person_id", "id"))


def predictions_by_name(rows: DataFrame) -> DataFrame:
    """Rows per predicted name; an empty name counts as null."""
    name = F.nullif(F.col("predicted_disorder_name"), F.lit(""))
    return rows.groupBy(name.alias("predicted_disorder_name")).agg(F.count(F.lit(1)).alias("predictions"))


def read_name_counts(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """Predictions per name up to and including a committed batch."""
    return spark.read.schema("predicted_disorder_name string, predictions long").parquet(f"{table}/names/b={batch_id}")


def merge_batch(
    spark: SparkSession, table: str, rows: DataFrame, files: DataFrame, batch_id: int, most_runs: int = MOST_RUNS
) -> None:
    """Add one micro-batch, and the rows that waited for their file, to the table."""
    before, runs = committed_runs(spark, table, before=batch_id)
    arriving = rows.select(*PREDICTION_ROWS_SCHEMA.names)
    if before >= 0:
        arriving = arriving.union(spark.read.schema(PREDICTION_ROWS_SCHEMA).parquet(f"{table}/waiting/b={before}"))
    arriving = arriving.persist()
    try:
        listed = files.select("file_path")
        arriving.join(listed, "file_path", "left_anti").select(*arriving.columns).write.mode("overwrite").parquet(
            f"{table}/waiting/b={batch_id}"
        )
        runs = [*runs, f"runs/b={batch_id}"]
        keyed = keyed_rows(arriving, files)
        latest_of(keyed).write.mode("overwrite").parquet(f"{table}/{runs[-1]}")
        names = predictions_by_name(keyed)
        if before >= 0:
            names = names.union(read_name_counts(spark, table, before))
        names = names.groupBy("predicted_disorder_name").agg(F.sum("predictions").alias("predictions"))
        names.coalesce(1).write.mode("overwrite").parquet(f"{table}/names/b={batch_id}")
    finally:
        arriving.unpersist()
    if len(runs) > most_runs:
        merged = f"merged/b={batch_id}"
        read_runs(spark, table, runs).write.mode("overwrite").parquet(f"{table}/{merged}")
        runs = [merged]
    head = spark.createDataFrame([(run, batch_id) for run in runs], "run string, h long").coalesce(1)
    head.write.mode("overwrite").parquet(f"{table}/heads/b={batch_id}")


def start_upsert(
    rows_stream: DataFrame,
    files: Callable[[], DataFrame],
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "5 seconds",
):
    """Start adding arriving prediction rows to the table at ``table``.

    ``files`` reads the file list; it is called for every micro-batch, so
    files listed after the start count.
    """
    spark = rows_stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, table, batch, files(), batch_id)

    writer = rows_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The keyed table as of its last committed batch."""
    _, runs = committed_runs(spark, table)
    if not runs:
        raise FileNotFoundError(f"no committed batch under {table}")
    return read_runs(spark, table, runs)


def read_board(spark: SparkSession, table: str) -> DataFrame:
    """How many people stand at each predicted class as of the last committed batch.

    One row per name that any prediction has had: ``persons`` whose latest
    prediction it is (0 if all have moved on) and all its ``predictions``.
    """
    batch, runs = committed_runs(spark, table)
    if not runs:
        raise FileNotFoundError(f"no committed batch under {table}")
    standing = predictions_by_name(read_runs(spark, table, runs)).select(
        F.col("predicted_disorder_name").alias("name"), F.col("predictions").alias("persons")
    )
    names = read_name_counts(spark, table, batch)
    return names.join(standing, names["predicted_disorder_name"].eqNullSafe(standing["name"]), "left").select(
        "predicted_disorder_name", F.coalesce("persons", F.lit(0)).cast("long").alias("persons"), "predictions"
    )
