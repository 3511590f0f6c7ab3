"""Reading a folder of prediction CSV files into the tabular form used by the lookups.

``read_prediction_folder`` returns two DataFrames shaped like the archived
tables: one row per file (path, modification time, header line) and one row
per data row (path, row number from 1, the six report cells as text).
Rows are read as CSV records, so quoted cells may hold commas, quotes and line
breaks; a row's number is its place among the file's records.  Cells are mapped
by the file's own header, so files with other or fewer columns keep null cells
instead of shifted ones.  Empty files hold no header and no rows and are not
listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from somnia.operators.joins import bounded_broadcast
from somnia.session import stored
from somnia.sources.tables import PREDICTION_CELLS

# Header names of the report cells, in the order of PREDICTION_CELLS.
CELL_HEADERS = (
    "Person ID",
    "Sleep Disorder Index",
    "Original Disorder Name",
    "Predicted Disorder Index",
    "Predicted Disorder Name",
    "timestamp",
)


def _scan(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")


def read_prediction_folder(spark: SparkSession, path: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(files, rows)`` of every ``*.csv`` file under ``path`` (recursively).

    ``file_path`` is made relative to ``root`` (default ``path``).  Cells are
    text, unchanged, and null when empty.  A file may end its lines with LF or
    CRLF.  As a record can hold line breaks, each file is read by one task.
    """
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    base = (root or path).rstrip("/") + "/"
    file_path = F.regexp_replace(decoded, r"^.*?" + _escape(base.split("://")[-1]), "").alias("file_path")
    place = F.monotonically_increasing_id().alias("place")

    modified_at = F.col("_metadata.file_modification_time").alias("modified_at")
    lines = _scan(spark).text(path).where("_metadata.file_block_start = 0").select(file_path, modified_at, place, "value")
    files = lines.groupBy("file_path", "modified_at").agg(F.min_by("value", "place").alias("header"))
    files = stored(files, "prediction-files")

    width = files.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(width))
    records = _scan(spark).options(multiLine="true", quote='"', escape='"', header="false").schema(schema).csv(path)
    in_file = Window.partitionBy("file_path").orderBy("place")
    numbered = records.select(file_path, place, F.array(*records.columns).alias("cells")).withColumn("line_no", F.row_number().over(in_file) - 1)
    names = files.select("file_path", F.split("header", ",").alias("names"))
    parsed = numbered.where("line_no > 0").join(bounded_broadcast(names), "file_path")

    def cell(header: str) -> Column:
        at = F.array_position("names", header).cast("int")
        return F.when(at > 0, F.nullif(F.get("cells", at - 1), F.lit("")))

    return files, parsed.select("file_path", "line_no", *[cell(h).alias(c) for c, h in zip(PREDICTION_CELLS, CELL_HEADERS, strict=True)])


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch)
    return "".join(out)
