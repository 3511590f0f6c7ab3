"""Jobs over the prediction output folder and the web app's log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.functions.labels import decode_label
from somnia.functions.numbers import strict_code
from somnia.functions.text import format_log_line
from somnia.operators import metrics as ME
from somnia.operators import results as R
from somnia.operators.asof import latest_as_of
from somnia.plans.forms import NORMALIZE_SUBMISSIONS_SQL, normalized_submissions
from somnia.session import stored
from somnia.sources.predictions import read_prediction_folder
from somnia.sources.tables import PREDICTION_CELLS, read_table
from somnia.spec import HEALTH

LOOKUP_PERSON = 7
ROW_ORDER = ("modified_at", "file_path", "line_no")


def prediction_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every prediction file whose header has the id and predicted-name columns."""
    files = read_table(spark, data_dir, "prediction_files")
    rows = read_table(spark, data_dir, "prediction_rows")
    return R.usable_rows(files, rows).select("file_path", "line_no", "modified_at", *PREDICTION_CELLS)


def scan_prediction_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of the usable files in a prediction folder, with its file's modification time."""
    rows = R.usable_rows(*read_prediction_folder(spark, folder))
    return rows.select("file_path", "line_no", "modified_at", *PREDICTION_CELLS)


def coerce_logged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged id cell as the lookup reads it: a number truncated toward zero, else -1."""
    rows = read_table(spark, data_dir, "prediction_rows")
    return rows.select("file_path", "line_no", "person_id", R.coerce_id(F.col("person_id")).alias("id"))


def identified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable prediction rows with their coerced id."""
    return prediction_files_scan(spark, data_dir).withColumn("id", R.coerce_id(F.col("person_id")))


def person_prediction_rows(spark: SparkSession, data_dir: str, person: int = LOOKUP_PERSON) -> DataFrame:
    """Every usable logged row of one person."""
    rows = identified_rows(spark, data_dir).where(F.col("id") == person)
    return rows.select("file_path", "line_no", "modified_at", "predicted_disorder_index", "predicted_disorder_name")


def latest_prediction_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's latest logged row: newest file (ties to the larger path), then the last line."""
    rows = identified_rows(spark, data_dir).where(F.col("id") != -1)
    cells = [c for c in PREDICTION_CELLS if c != "person_id"]
    latest = R.latest_per_key(rows, "id", ROW_ORDER, cells)
    return latest.select(
        F.col("id").alias("person_id"), "file_path", "line_no", "modified_at", *cells
    )


def latest_prediction_for_person(spark: SparkSession, data_dir: str, person: int = LOOKUP_PERSON) -> DataFrame:
    """The app's lookup for one person: one row, or none when the person is absent."""
    rows = identified_rows(spark, data_dir).where(F.col("id") == person)
    latest = R.latest_per_key(rows, "id", ROW_ORDER, ["predicted_disorder_name"])
    return latest.select(F.col("id").alias("person_id"), "file_path", "line_no", "predicted_disorder_name")


def decode_logged_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predicted codes decoded with training's coding, flagging stored names that disagree."""
    rows = read_table(spark, data_dir, "prediction_rows")
    name = decode_label(strict_code(F.col("predicted_disorder_index")), HEALTH.label_names, HEALTH.unknown_name)
    agrees = F.when(F.col("predicted_disorder_name").isNotNull(), F.col("predicted_disorder_name") == name)
    return rows.select("file_path", "line_no", "predicted_disorder_index", name.alias("name"), agrees.alias("agrees"))


def logged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, prediction) of usable rows whose two code cells are plain integers."""
    rows = prediction_files_scan(spark, data_dir)
    pairs = rows.select(
        strict_code(F.col("sleep_disorder_index")).alias("label"),
        strict_code(F.col("predicted_disorder_index")).alias("prediction"),
    )
    return pairs.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())


def logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ME.overall_scores(ME.confusion_counts(logged_pairs(spark, data_dir)))


def prediction_log_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged (label, prediction) counts over every class seen, zero cells included."""
    counts = ME.confusion_counts(logged_pairs(spark, data_dir))
    return ME.dense_confusion(counts).select(
        F.col("label").cast("int"), F.col("prediction").cast("int"), "n"
    )


def prediction_log_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of logged pairs whose predicted code equals the actual code."""
    return logged_scores(spark, data_dir).select("n_pairs", "accuracy")


def prediction_log_weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-weighted mean of per-class precision of the logged pairs."""
    return logged_scores(spark, data_dir).select("n_pairs", "weighted_precision")


def prediction_log_weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-weighted mean of per-class recall of the logged pairs (equals accuracy)."""
    return logged_scores(spark, data_dir).select("n_pairs", "weighted_recall")


def prediction_log_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-weighted mean of per-class F1 of the logged pairs."""
    return logged_scores(spark, data_dir).select("n_pairs", "weighted_f1")


def prediction_log_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four scores of the logged pairs as one row per metric."""
    scores = logged_scores(spark, data_dir)
    return ME.metrics_long(
        scores,
        [],
        [("accuracy", "Accuracy"), ("weighted_precision", "Precision"), ("weighted_recall", "Recall"), ("weighted_f1", "F1-Score")],
    )


def submission_log_marker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-log lines that record a prediction ('Predicted:', case-sensitive)."""
    return R.marker_lines(read_table(spark, data_dir, "submission_log")).select("line_id", "line")


def parse_predicted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted name of each marked line: text after the last marker, stripped."""
    return R.predicted_names(read_table(spark, data_dir, "submission_log"))


def predicted_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged submissions per predicted name, with each name's first line id."""
    return R.name_counts(R.predicted_names(read_table(spark, data_dir, "submission_log")))


def submission_log_lines_from_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app's log line for each accepted submission whose person has a logged prediction.

    The persons' latest rows are written first, so that the join on the person
    id reads both sides as plain tables and adaptive execution can split a hot
    person's submissions over several tasks.
    """
    subs = normalized_submissions(spark, data_dir).select("submission_id", "submitted_at", "person_id")
    latest = latest_prediction_per_person(spark, data_dir).select("person_id", "predicted_disorder_name")
    latest = stored(latest, "latest-predictions")
    joined = subs.join(latest, "person_id", "inner")
    return joined.select(
        "submission_id",
        format_log_line(F.col("submitted_at"), F.col("person_id"), F.col("predicted_disorder_name")).alias("line"),
    )


def latest_prediction_at_submission(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """For each accepted submission, the person's latest logged prediction as of the submission time.

    Point-in-time version of the lookup: only rows of usable files modified at
    or before ``submitted_at`` count (the app could not have read a later
    file), and among them the newest file wins, ties to the larger path, then
    the last line.  Submissions whose person had no such row keep null
    prediction columns.  An as-of join by time buckets: no submission is
    paired with all of its person's rows.
    """
    subs = normalized_submissions(spark, data_dir).select("submission_id", "person_id", "submitted_at")
    rows = identified_rows(spark, data_dir).where(F.col("id") != -1).select(
        F.col("id").alias("person_id"),
        "modified_at",
        "file_path",
        "line_no",
        "predicted_disorder_index",
        "predicted_disorder_name",
    )
    return latest_as_of(
        subs,
        rows,
        key="person_id",
        at="submitted_at",
        event_time="modified_at",
        order=["modified_at", "file_path", "line_no"],
        payload=["predicted_disorder_index", "predicted_disorder_name"],
        bucket_seconds=bucket_seconds,
    ).select(
        "submission_id",
        "person_id",
        "submitted_at",
        "file_path",
        "line_no",
        "modified_at",
        "predicted_disorder_index",
        "predicted_disorder_name",
    )


# Reference SQL (DuckDB) for the jobs above.

USABLE_ROWS_SQL = """
SELECT r.file_path, r.line_no, f.modified_at, r.person_id, r.sleep_disorder_index, r.original_disorder_name,
       r.predicted_disorder_index, r.predicted_disorder_name, r.stamp
FROM prediction_rows r JOIN prediction_files f USING (file_path)
WHERE list_contains(string_split(f.header, ','), 'Person ID')
  AND list_contains(string_split(f.header, ','), 'Predicted Disorder Name')
"""

_ID_SQL = r"""CASE
  WHEN regexp_full_match(trim(person_id, ' '), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(trim(person_id, ' ') AS BIGINT), -1)
  WHEN regexp_full_match(trim(person_id, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       AND TRY_CAST(trim(person_id, ' ') AS DOUBLE) >= -9.223372036854775808e18
       AND TRY_CAST(trim(person_id, ' ') AS DOUBLE) < 9.223372036854775808e18
    THEN CAST(trunc(TRY_CAST(trim(person_id, ' ') AS DOUBLE)) AS BIGINT)
  ELSE -1 END"""

COERCE_LOGGED_IDS_SQL = f"""
SELECT file_path, line_no, person_id, {_ID_SQL} AS id FROM prediction_rows
"""

IDENTIFIED_ROWS_SQL = f"""
SELECT *, {_ID_SQL} AS id FROM ({USABLE_ROWS_SQL})
"""

PERSON_ROWS_SQL = f"""
SELECT file_path, line_no, modified_at, predicted_disorder_index, predicted_disorder_name
FROM ({USABLE_ROWS_SQL}) WHERE {_ID_SQL} = 7
"""

LATEST_PER_PERSON_SQL = f"""
WITH u AS (SELECT *, {_ID_SQL} AS id FROM ({USABLE_ROWS_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, file_path DESC, line_no DESC) AS rn
      FROM u WHERE id <> -1)
SELECT id AS person_id, file_path, line_no, modified_at, sleep_disorder_index, original_disorder_name,
       predicted_disorder_index, predicted_disorder_name, stamp
FROM r WHERE rn = 1
"""

LATEST_FOR_PERSON_SQL = f"""
SELECT person_id, file_path, line_no, predicted_disorder_name FROM ({LATEST_PER_PERSON_SQL}) WHERE person_id = 7
"""

_CODE_NAME_SQL = """CASE WHEN regexp_full_match(trim(predicted_disorder_index, ' '), '-?[0-9]+')
    THEN CASE TRY_CAST(trim(predicted_disorder_index, ' ') AS INTEGER) WHEN 0 THEN 'No Disorder'
         WHEN 1 THEN 'Sleep Apnea' WHEN 2 THEN 'Insomnia' ELSE 'Unknown' END
    ELSE 'Unknown' END"""

DECODE_LOGGED_INDICES_SQL = f"""
SELECT file_path, line_no, predicted_disorder_index, {_CODE_NAME_SQL} AS name,
       CASE WHEN predicted_disorder_name IS NULL THEN NULL ELSE predicted_disorder_name = {_CODE_NAME_SQL} END AS agrees
FROM prediction_rows
"""

LOGGED_PAIRS_SQL = f"""
SELECT TRY_CAST(trim(sleep_disorder_index, ' ') AS INTEGER) AS label,
       TRY_CAST(trim(predicted_disorder_index, ' ') AS INTEGER) AS prediction
FROM ({USABLE_ROWS_SQL})
WHERE regexp_full_match(trim(sleep_disorder_index, ' '), '-?[0-9]+')
  AND regexp_full_match(trim(predicted_disorder_index, ' '), '-?[0-9]+')
  AND TRY_CAST(trim(sleep_disorder_index, ' ') AS INTEGER) IS NOT NULL
  AND TRY_CAST(trim(predicted_disorder_index, ' ') AS INTEGER) IS NOT NULL
"""

PREDICTION_LOG_CONFUSION_SQL = f"""
WITH p AS ({LOGGED_PAIRS_SQL}),
c AS (SELECT label AS c FROM p UNION SELECT prediction FROM p)
SELECT a.c AS label, b.c AS prediction,
       CAST((SELECT count(*) FROM p WHERE p.label = a.c AND p.prediction = b.c) AS BIGINT) AS n
FROM c a, c b
"""

_CLASS_STATS_SQL = f"""
WITH p AS ({LOGGED_PAIRS_SQL}),
c AS (SELECT label AS c FROM p UNION SELECT prediction FROM p),
s AS (SELECT c.c,
             (SELECT count(*) FROM p WHERE p.label = c.c) AS n_c,
             (SELECT count(*) FROM p WHERE p.prediction = c.c) AS p_c,
             (SELECT count(*) FROM p WHERE p.label = c.c AND p.prediction = c.c) AS tp_c
      FROM c),
t AS (SELECT count(*) AS n FROM p)
"""

PREDICTION_LOG_ACCURACY_SQL = _CLASS_STATS_SQL + """
SELECT CAST(t.n AS BIGINT) AS n_pairs, CASE WHEN t.n = 0 THEN NULL ELSE (SELECT sum(tp_c) FROM s) / t.n END AS accuracy FROM t
"""

PREDICTION_LOG_PRECISION_SQL = _CLASS_STATS_SQL + """
SELECT CAST(t.n AS BIGINT) AS n_pairs,
       CASE WHEN t.n = 0 THEN NULL ELSE (SELECT sum(CASE WHEN p_c > 0 THEN n_c * tp_c / p_c ELSE 0 END) FROM s) / t.n END AS weighted_precision
FROM t
"""

PREDICTION_LOG_RECALL_SQL = _CLASS_STATS_SQL + """
SELECT CAST(t.n AS BIGINT) AS n_pairs,
       CASE WHEN t.n = 0 THEN NULL ELSE (SELECT sum(CASE WHEN n_c > 0 THEN tp_c ELSE 0 END) FROM s) / t.n END AS weighted_recall
FROM t
"""

PREDICTION_LOG_F1_SQL = _CLASS_STATS_SQL + """
SELECT CAST(t.n AS BIGINT) AS n_pairs,
       CASE WHEN t.n = 0 THEN NULL ELSE (SELECT sum(CASE WHEN n_c + p_c > 0 THEN n_c * 2.0 * tp_c / (n_c + p_c) ELSE 0 END) FROM s) / t.n END AS weighted_f1
FROM t
"""

PREDICTION_LOG_METRICS_LONG_SQL = f"""
SELECT 'Accuracy' AS metric, accuracy AS score FROM ({PREDICTION_LOG_ACCURACY_SQL})
UNION ALL SELECT 'Precision', weighted_precision FROM ({PREDICTION_LOG_PRECISION_SQL})
UNION ALL SELECT 'Recall', weighted_recall FROM ({PREDICTION_LOG_RECALL_SQL})
UNION ALL SELECT 'F1-Score', weighted_f1 FROM ({PREDICTION_LOG_F1_SQL})
"""

MARKER_LINES_SQL = """
SELECT line_id, line FROM submission_log WHERE strpos(line, 'Predicted:') > 0
"""

# Leading and trailing characters with the Unicode White_Space property.
_WS = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

PARSED_NAMES_SQL = f"""
SELECT line_id,
       regexp_replace(string_split(line, 'Predicted:')[-1], '^{_WS}+|{_WS}+$', '', 'g') AS predicted_name
FROM submission_log WHERE strpos(line, 'Predicted:') > 0
"""

PREDICTED_CLASS_COUNTS_SQL = f"""
SELECT predicted_name, count(*) AS n, min(line_id) AS first_line_id FROM ({PARSED_NAMES_SQL}) GROUP BY 1
"""

PREDICTION_AT_SUBMISSION_SQL = f"""
WITH s AS (SELECT submission_id, person_id, submitted_at FROM ({NORMALIZE_SUBMISSIONS_SQL})),
u AS (SELECT *, {_ID_SQL} AS id FROM ({USABLE_ROWS_SQL})),
c AS (SELECT s.submission_id, s.person_id, s.submitted_at, u.file_path, u.line_no, u.modified_at,
             u.predicted_disorder_index, u.predicted_disorder_name,
             row_number() OVER (PARTITION BY s.submission_id
                                ORDER BY u.modified_at DESC NULLS LAST, u.file_path DESC, u.line_no DESC) AS rn
      FROM s LEFT JOIN u ON u.id = s.person_id AND u.id <> -1 AND u.modified_at <= s.submitted_at)
SELECT submission_id, person_id, submitted_at, file_path, line_no, modified_at, predicted_disorder_index,
       predicted_disorder_name
FROM c WHERE rn = 1
"""
