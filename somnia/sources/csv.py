"""CSV sources and sinks that round-trip every value they can represent.

Writing keeps leading and trailing spaces, doubles quotes inside quoted cells
(RFC 4180) rather than using backslashes, writes nulls and empty strings as
empty cells and NaN as ``NaN``.  Reading uses a declared schema (no inference
pass) and multi-line records, so cells holding line breaks survive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnia.functions.labels import null_tokens

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV folder with a header, replacing earlier output by default."""
    (
        df.write.mode(mode)
        .options(**_COMMON)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder with a header; only empty cells are null.

    With a declared schema there is no inference pass; without one, types
    are inferred, which costs an extra scan.
    """
    reader = (
        spark.read.options(**_COMMON)
        .option("multiLine", "true")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
    )
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def csv_scan_null_tokens(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    tokens: Iterable[str],
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read a CSV folder in which several tokens mean missing.

    Spark's ``nullValue`` takes one token, so the cells are read as text, the
    tokens are turned into null and the text is then cast with ``try_cast``.
    ``columns`` limits the token rule to some columns (all by default).
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = csv_scan(spark, path, text_schema)
    tokens = list(tokens)
    chosen = set(columns) if columns is not None else {f.name for f in schema.fields}
    out: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in chosen:
            c = null_tokens(c, tokens)
        out.append(c.try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType() else c.alias(f.name))
    return raw.select(*out)
