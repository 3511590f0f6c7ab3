"""What the service holds about a person: their current profile, and its erasure."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from somnia.functions.numbers import SIGNED_INTEGER, decimal_places, is_missing_number, trim_spaces, truncated_long
from somnia.functions.records import INTAKE_TYPES, decode_records
from somnia.operators.messages import MESSAGE_KEY
from somnia.operators.results import coerce_id
from somnia.session import fresh_folder
from somnia.sources.tables import read_table, table_path
from somnia.spec import HEALTH

PROFILE_FIELDS = tuple(f for f in INTAKE_TYPES if f[0] not in (HEALTH.key, HEALTH.wire_label_code))
MISSING_TEXT = "NaN"  # how replayed survey rows write a missing text
LOAD_TEST_PERSON = 7

# A person id in JSON text, whole or damaged: the quoted name, a colon and a number, quoted or not.
_WRITTEN_ID = rf'(?i)"{HEALTH.wire(HEALTH.key)}"\s*:\s*"?([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?)'


def latest_known(records: DataFrame, key: str, order: tuple[str, ...], fields: tuple[tuple[str, T.DataType], ...]) -> DataFrame:
    """One row per ``key``: each field at its last known value by ``order``, ``updated_at`` and the number of ``records``.

    No two different records of a key may be equal in ``order``.  The last
    complete record outdates all complete ones before it, so it is kept whole.
    Only incomplete records are compared field by field, each field as a
    maximum of (order, value).  A key with a large share of all records is
    thereby reduced before the shuffle, which carries the order once for a
    complete record and not with every field.
    """
    names = [name for name, _ in fields]

    def is_known(name: str, dtype: T.DataType) -> Column:
        missing = F.col(name).isNull() | (F.col(name) == MISSING_TEXT) if isinstance(dtype, T.StringType) else is_missing_number(F.col(name))
        return ~missing

    def last(name: str) -> Column:
        of_complete = F.struct(*[F.col("complete")[c].alias(c) for c in (*order, name)])
        return F.greatest(of_complete, F.col(f"last_{name}"))[name].alias(name)

    known = {name: is_known(name, dtype) for name, dtype in fields}
    complete = reduce(and_, known.values())
    found = records.groupBy(key).agg(
        F.max(F.when(complete, F.struct(*order, *names))).alias("complete"),
        *[F.max(F.when(~complete & known[name], F.struct(*order, name))).alias(f"last_{name}") for name in names],
        F.max(order[0]).alias("updated_at"),
        F.count(F.lit(1)).alias("records"),
    )
    return found.select(key, *[last(name) for name in names], "updated_at", "records")


def current_person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's current profile from all their intake records.

    An incomplete record updates only the fields that it has; a gap never
    hides a value known before.
    """
    decoded = decode_records(read_table(spark, data_dir, "topic_messages"), [*MESSAGE_KEY, "timestamp"])
    known = decoded.where("person_id is not null").drop(HEALTH.wire_label_code).distinct()
    return latest_known(known, HEALTH.key, ("timestamp", *MESSAGE_KEY), PROFILE_FIELDS)


def _of_topic(rows: DataFrame, person: int) -> DataFrame:
    number = lambda t: (truncated_long(t) == person) & (decimal_places(t) == 0)
    written = F.exists(F.regexp_extract_all(F.col("value").cast("string"), F.lit(_WRITTEN_ID), F.lit(1)), number)
    decoded = decode_records(rows, rows.columns, [(HEALTH.key, T.LongType())])
    return decoded.withColumn("theirs", (F.col("key").cast("string") == str(person)) | (F.col(HEALTH.key) == person) | written).drop(HEALTH.key)


def _of_forms(rows: DataFrame, person: int) -> DataFrame:
    cell = trim_spaces(F.col("person_id"))
    return rows.withColumn("theirs", cell.rlike(SIGNED_INTEGER) & (truncated_long(cell) == person))


# How each raw table tells whose a row is: functions that add ``theirs``, true for the person's rows.
OWNERS = {
    "health_survey": lambda rows, person: rows.withColumn("theirs", F.col("person_id") == person),
    "topic_messages": _of_topic,
    "form_submissions": _of_forms,
    "prediction_rows": lambda rows, person: rows.withColumn("theirs", coerce_id(F.col("person_id")) == person),
    "submission_log": lambda rows, person: rows.withColumn("theirs", F.col("line").rlike(f"User ID {person}(?![0-9])")),
}


def erase_person(spark: SparkSession, data_dir: str, person: int = LOAD_TEST_PERSON, out_dir: str | None = None) -> DataFrame:
    """Write all raw tables without one person's rows; returns the rows ``removed`` and ``kept`` per table.

    The tables go to ``out_dir`` under the names they have in ``data_dir``; it
    must not hold them yet, and by default is made under the shared root.  The
    old tables are left for the caller to delete.  A row counts as
    the person's even where its record is damaged, as long as their id can be
    read in it.  Both counts are taken from the tables as written.
    """
    out = out_dir or fresh_folder(spark, "without-person")
    counts = []
    for name, owned in OWNERS.items():
        rows = spark.read.parquet(table_path(data_dir, name))
        owned(rows, person).where("theirs is not true").drop("theirs").write.parquet(table_path(out, name))
        left = spark.read.schema(rows.schema).parquet(table_path(out, name))
        total, kept = (t.agg(F.count(F.lit(1)).alias("n")) for t in (rows, left))
        counts += [total.select(F.lit(name).alias("table_name"), F.col("n").alias("removed"), F.lit(0).cast("long").alias("kept")),
                   kept.select(F.lit(name).alias("table_name"), (-F.col("n")).alias("removed"), F.col("n").alias("kept"))]
    return reduce(DataFrame.union, counts).groupBy("table_name").agg(F.sum("removed").alias("removed"), F.sum("kept").alias("kept"))
