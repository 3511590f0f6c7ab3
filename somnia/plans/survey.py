"""Survey preparation jobs: label coding, trainable rows, splits and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.functions.labels import encode_label, null_tokens
from somnia.functions.hashing import seeded_hash32, share_threshold
from somnia.operators import labels as L
from somnia.operators import splits as S
from somnia.session import artifact_folder, stored
from somnia.sources.csv import csv_scan, csv_sink
from somnia.sources.tables import SURVEY_SCHEMA, read_table
from somnia.spec import HEALTH

SEED = 42
TRAIN_SHARE = 0.8


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "health_survey")


def survey_pandas_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey label as pandas' CSV reader sees it: its missing tokens become null."""
    s = survey(spark, data_dir)
    return s.select("person_id", null_tokens(F.col("sleep_disorder")).alias("sleep_disorder"))


def first_seen_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels (null included) numbered from 0 by their smallest person_id."""
    labels = survey_pandas_null_tokens(spark, data_dir)
    d = L.first_seen_dictionary(labels, "sleep_disorder", "person_id")
    return d.select("code", F.col("value").alias("label"), F.col("first_seen").alias("first_person_id"))


def apply_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey row with its label's first-seen code; a null label takes the null entry's code."""
    labels = survey_pandas_null_tokens(spark, data_dir)
    d = L.first_seen_dictionary(labels, "sleep_disorder", "person_id")
    coded = L.apply_dictionary(labels, "sleep_disorder", d, out="code")
    return coded.select("person_id", F.col("sleep_disorder").alias("label"), "code")


def encode_label_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw label mapped by training's fixed list (None 0, Sleep Apnea 1, Insomnia 2, else -1)."""
    s = survey(spark, data_dir)
    return s.select("person_id", "sleep_disorder", encode_label(F.col("sleep_disorder"), HEALTH.label_codes).alias("code"))


def encoded_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.encode_labels_first_seen(survey(spark, data_dir), HEALTH)


def encode_survey_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add first-seen label codes to every survey row and write the table as CSV.

    The CSV (header, nulls as empty cells) replaces earlier output at
    ``out_dir``; by default one folder per data set under the shared root.
    """
    encoded = stored(encoded_survey(spark, data_dir), "encoded-survey")
    csv_sink(encoded, out_dir or artifact_folder(spark, data_dir, "encoded-survey"))
    return encoded


def trainable_survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person with a known label code and every numeric feature present."""
    return L.trainable_rows(survey(spark, data_dir), HEALTH)


def pandas_token_two_class_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The apnea and insomnia rows left once 'None' is read as missing."""
    return L.pandas_token_two_class_rows(survey(spark, data_dir), HEALTH)


def keyed_trainable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainable rows with ``h`` and ``side`` from the seeded hash of the id."""
    return S.keyed_split(trainable_survey_rows(spark, data_dir), "person_id", SEED, TRAIN_SHARE)


def keyed_split_80_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trainable person's hash and side; map-only, independent of partitioning."""
    return keyed_trainable(spark, data_dir).select("person_id", "h", "side")


def random_split_80_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainable persons split about 80/20 with Spark's seeded random split."""
    return S.random_split(trainable_survey_rows(spark, data_dir), (0.8, 0.2), SEED).select("person_id", "side")


def exact_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly round(0.8 n) of the distinct surveyed persons train; the rest are held out."""
    ids = survey(spark, data_dir).select("person_id").distinct()
    return S.exact_split(ids, "person_id", SEED, TRAIN_SHARE).select("person_id", "side")


def split_survey_exact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encoded survey rows with an exact 80/20 split by person; both sides written as CSV.

    ``out_dir`` receives ``train/`` and ``test/`` CSV folders, replacing
    earlier output; by default one folder per data set under the shared root.
    """
    encoded = encoded_survey(spark, data_dir)
    split = S.exact_split(encoded, "person_id", SEED, TRAIN_SHARE).withColumnRenamed("side", "split")
    split = stored(split, "survey-split")
    out = out_dir or artifact_folder(spark, data_dir, "survey-split")
    for side in (S.TRAIN, S.TEST):
        csv_sink(split.where(F.col("split") == side).drop("split"), f"{out}/{side}")
    return split


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per split side and label code."""
    return keyed_trainable(spark, data_dir).groupBy("side", "label").agg(F.count(F.lit(1)).alias("n"))


def tuple_text() -> F.Column:
    """The '|'-joined text of a row's ten raw features; null as the empty string."""
    parts = []
    for name in ("age", "sleep_duration", "quality_of_sleep", "physical_activity_level", "stress_level",
                 "heart_rate", "daily_steps", "gender", "occupation", "bmi_category"):
        c = F.col(name)
        if name == "sleep_duration":
            text = F.format_string("%.1f", c)
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws("|", *parts)


def feature_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainable persons split by a seeded hash of their feature tuple: equal tuples share a side."""
    rows = trainable_survey_rows(spark, data_dir)
    h = seeded_hash32(SEED, tuple_text())
    side = F.when(h < F.lit(share_threshold(TRAIN_SHARE)), F.lit(S.TRAIN)).otherwise(F.lit(S.TEST))
    return rows.select("person_id", side.alias("side"))


FEATURE_TUPLE = (
    "age", "sleep_duration", "quality_of_sleep", "physical_activity_level", "stress_level",
    "heart_rate", "daily_steps", "gender", "occupation", "bmi_category",
)


def holdout_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many test persons of the keyed split share their full feature tuple with a train person.

    One aggregation by tuple (grouping treats nulls as equal), then a global
    sum: no join, and a tuple shared by many persons is pre-aggregated.
    """
    rows = keyed_trainable(spark, data_dir)
    by_tuple = rows.groupBy(*FEATURE_TUPLE).agg(
        F.sum(F.when(F.col("side") == S.TRAIN, 1).otherwise(0)).alias("tr"),
        F.sum(F.when(F.col("side") == S.TEST, 1).otherwise(0)).alias("te"),
    )
    return by_tuple.agg(
        F.coalesce(F.sum("tr"), F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce(F.sum("te"), F.lit(0)).cast("long").alias("test_rows"),
        F.coalesce(F.sum(F.when(F.col("tr") > 0, F.col("te")).otherwise(0)), F.lit(0)).cast("long").alias("test_rows_seen"),
        F.count(F.lit(1)).cast("long").alias("distinct_tuples"),
    )


def survey_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the survey as CSV with a header and read it back with the declared schema."""
    out = out_dir or artifact_folder(spark, data_dir, "survey-csv")
    csv_sink(survey(spark, data_dir), out)
    return csv_scan(spark, out, SURVEY_SCHEMA)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

SURVEY_NULL_TOKENS_SQL = """
SELECT person_id,
       CASE WHEN sleep_disorder IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
            '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN NULL ELSE sleep_disorder END AS sleep_disorder
FROM health_survey
"""

FIRST_SEEN_LABEL_CODES_SQL = f"""
WITH l AS ({SURVEY_NULL_TOKENS_SQL}),
f AS (SELECT sleep_disorder AS label, min(person_id) AS first_person_id FROM l GROUP BY 1)
SELECT CAST((SELECT count(*) FROM f f2 WHERE f2.first_person_id < f.first_person_id) AS INTEGER) AS code,
       label, first_person_id
FROM f
"""

APPLY_LABEL_DICTIONARY_SQL = f"""
WITH l AS ({SURVEY_NULL_TOKENS_SQL}), d AS ({FIRST_SEEN_LABEL_CODES_SQL})
SELECT l.person_id, l.sleep_disorder AS label, d.code
FROM l LEFT JOIN d ON l.sleep_disorder IS NOT DISTINCT FROM d.label
"""

ENCODE_LABEL_FIXED_SQL = """
SELECT person_id, sleep_disorder,
       CAST(CASE sleep_disorder WHEN 'None' THEN 0 WHEN 'Sleep Apnea' THEN 1 WHEN 'Insomnia' THEN 2 ELSE -1 END AS INTEGER) AS code
FROM health_survey
"""

_LABEL_TOKENS_CASE = """CASE WHEN s.sleep_disorder IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
  '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  THEN NULL ELSE s.sleep_disorder END"""

ENCODED_SURVEY_SQL = f"""
WITH d AS ({FIRST_SEEN_LABEL_CODES_SQL})
SELECT s.person_id, s.gender, s.age, s.occupation, s.sleep_duration, s.quality_of_sleep,
       s.physical_activity_level, s.stress_level, s.bmi_category, s.blood_pressure, s.heart_rate,
       s.daily_steps, {_LABEL_TOKENS_CASE} AS sleep_disorder, d.code AS sleep_disorder_index
FROM health_survey s
LEFT JOIN d ON ({_LABEL_TOKENS_CASE}) IS NOT DISTINCT FROM d.label
"""

TRAINABLE_ROWS_SQL = """
SELECT DISTINCT person_id, age, sleep_duration, quality_of_sleep, physical_activity_level, stress_level,
       heart_rate, daily_steps, gender, occupation, bmi_category,
       CAST(CASE sleep_disorder WHEN 'None' THEN 0 WHEN 'Sleep Apnea' THEN 1 WHEN 'Insomnia' THEN 2 END AS INTEGER) AS label
FROM health_survey
WHERE sleep_disorder IN ('None', 'Sleep Apnea', 'Insomnia')
  AND age IS NOT NULL AND sleep_duration IS NOT NULL AND NOT isnan(sleep_duration)
  AND quality_of_sleep IS NOT NULL AND physical_activity_level IS NOT NULL AND stress_level IS NOT NULL
  AND heart_rate IS NOT NULL AND daily_steps IS NOT NULL
"""

PANDAS_TOKEN_TWO_CLASS_SQL = """
SELECT person_id, sleep_disorder,
       CAST(CASE sleep_disorder WHEN 'Sleep Apnea' THEN 1 WHEN 'Insomnia' THEN 2 END AS INTEGER) AS label
FROM health_survey WHERE sleep_disorder IN ('Sleep Apnea', 'Insomnia')
"""

KEYED_SPLIT_SQL = f"""
WITH t AS ({TRAINABLE_ROWS_SQL}),
h AS (SELECT person_id, CAST(CONCAT('0x', substr(md5(CONCAT('42:', CAST(person_id AS VARCHAR))), 1, 8)) AS BIGINT) AS h FROM t)
SELECT person_id, h, CASE WHEN h < 3435973836 THEN 'train' ELSE 'test' END AS side FROM h
"""

EXACT_HOLDOUT_SQL = """
WITH ids AS (SELECT DISTINCT person_id FROM health_survey),
h AS (SELECT person_id, CAST(CONCAT('0x', substr(md5(CONCAT('42:', CAST(person_id AS VARCHAR))), 1, 8)) AS BIGINT) AS h FROM ids),
r AS (SELECT person_id, row_number() OVER (ORDER BY h, person_id) AS rn, count(*) OVER () AS n FROM h)
SELECT person_id, CASE WHEN rn <= round_even(0.8 * n, 0) THEN 'train' ELSE 'test' END AS side FROM r
"""

SPLIT_SURVEY_EXACT_SQL = f"""
WITH e AS ({ENCODED_SURVEY_SQL}), s AS ({EXACT_HOLDOUT_SQL})
SELECT e.*, s.side AS split FROM e JOIN s USING (person_id)
"""

SPLIT_CLASS_COUNTS_SQL = f"""
WITH k AS ({KEYED_SPLIT_SQL}), t AS ({TRAINABLE_ROWS_SQL})
SELECT side, label, count(*) AS n FROM k JOIN t USING (person_id) GROUP BY 1, 2
"""

FEATURE_KEYED_SPLIT_SQL = f"""
WITH t AS ({TRAINABLE_ROWS_SQL}),
x AS (SELECT person_id, concat_ws('|',
        coalesce(CAST(age AS VARCHAR), ''), coalesce(printf('%.1f', sleep_duration), ''),
        coalesce(CAST(quality_of_sleep AS VARCHAR), ''), coalesce(CAST(physical_activity_level AS VARCHAR), ''),
        coalesce(CAST(stress_level AS VARCHAR), ''), coalesce(CAST(heart_rate AS VARCHAR), ''),
        coalesce(CAST(daily_steps AS VARCHAR), ''), coalesce(gender, ''), coalesce(occupation, ''),
        coalesce(bmi_category, '')) AS tup FROM t)
SELECT person_id,
       CASE WHEN CAST(CONCAT('0x', substr(md5(CONCAT('42:', tup)), 1, 8)) AS BIGINT) < 3435973836
            THEN 'train' ELSE 'test' END AS side
FROM x
"""

HOLDOUT_OVERLAP_SQL = f"""
WITH k AS ({KEYED_SPLIT_SQL}), t AS ({TRAINABLE_ROWS_SQL}),
j AS (SELECT t.*, k.side FROM t JOIN k USING (person_id)),
g AS (SELECT sum(CASE WHEN side = 'train' THEN 1 ELSE 0 END) AS tr,
             sum(CASE WHEN side = 'test' THEN 1 ELSE 0 END) AS te
      FROM j GROUP BY age, sleep_duration, quality_of_sleep, physical_activity_level, stress_level,
                      heart_rate, daily_steps, gender, occupation, bmi_category)
SELECT CAST(coalesce(sum(tr), 0) AS BIGINT) AS train_rows, CAST(coalesce(sum(te), 0) AS BIGINT) AS test_rows,
       CAST(coalesce(sum(CASE WHEN tr > 0 THEN te ELSE 0 END), 0) AS BIGINT) AS test_rows_seen,
       CAST(count(*) AS BIGINT) AS distinct_tuples
FROM g
"""

SURVEY_CSV_ROUND_TRIP_SQL = """
SELECT person_id, NULLIF(gender, '') AS gender, age, NULLIF(occupation, '') AS occupation, sleep_duration,
       quality_of_sleep, physical_activity_level, stress_level, NULLIF(bmi_category, '') AS bmi_category,
       NULLIF(blood_pressure, '') AS blood_pressure, heart_rate, daily_steps,
       NULLIF(sleep_disorder, '') AS sleep_disorder
FROM health_survey
"""
