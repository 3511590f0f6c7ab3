"""What the prediction log says about people over time, and about groups of people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somnia.functions.labels import encode_label
from somnia.functions.numbers import strict_code
from somnia.operators.asof import time_bucket
from somnia.plans.logs import IDENTIFIED_ROWS_SQL, LATEST_PER_PERSON_SQL, identified_rows, latest_prediction_per_person
from somnia.plans.survey import ENCODE_LABEL_FIXED_SQL
from somnia.session import stored
from somnia.sources.tables import read_table
from somnia.spec import HEALTH

ORDER = ("modified_at", "file_path", "line_no")
GROUPINGS = ("gender", "occupation", "bmi_category")


def person_prediction_history(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Each person's predictions over time, as stretches of equal names.

    Changes are counted within time buckets of a person, and carried from
    bucket to bucket by one row each, so a busy person's log is spread over
    many tasks.
    """
    name = F.struct(F.col("predicted_disorder_name").alias("name"))
    rows = identified_rows(spark, data_dir).where("id <> -1").select(
        F.col("id").alias("person_id"), *ORDER, name.alias("at"), time_bucket(F.col("modified_at"), bucket_seconds).alias("bucket")
    )
    within = Window.partitionBy("person_id", "bucket").orderBy(*ORDER)
    before = F.lag("at").over(within)
    rows = rows.withColumn("change", (before.isNotNull() & (before != F.col("at"))).cast("long"))
    rows = rows.withColumn("changes", F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    place = F.struct(*ORDER, "at")
    buckets = rows.groupBy("person_id", "bucket").agg(
        F.min(place)["at"].alias("first"), F.max(place)["at"].alias("last"), F.sum("change").alias("n")
    )
    along = Window.partitionBy("person_id").orderBy("bucket")
    buckets = buckets.withColumn("opens", (~F.lag("last").over(along).eqNullSafe(F.col("first"))).cast("long"))
    earlier = F.sum(F.col("opens") + F.col("n")).over(along) - F.col("n")
    numbered = rows.join(buckets.select("person_id", "bucket", earlier.alias("earlier")), ["person_id", "bucket"])
    return (
        numbered.groupBy("person_id", (F.col("earlier") + F.col("changes")).alias("stretch_no"))
        .agg(
            F.min("at")["name"].alias("predicted_disorder_name"),
            F.min("modified_at").alias("first_at"),
            F.max("modified_at").alias("last_at"),
            F.count(F.lit(1)).alias("predictions"),
        )
    )


def prediction_quality_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well people's latest predictions match their own survey labels, per group and overall."""
    latest = latest_prediction_per_person(spark, data_dir).select(
        "person_id", strict_code(F.col("predicted_disorder_index")).alias("predicted")
    )
    people = read_table(spark, data_dir, "health_survey").dropDuplicates([HEALTH.key])
    label = encode_label(F.col(HEALTH.label), HEALTH.label_codes)
    people = people.select("person_id", *GROUPINGS, label.alias("label")).where("label <> -1")
    counted = stored(latest.where("predicted in (0, 1, 2)").join(people, "person_id"), "counted-people")

    def share(condition: str, among: str = "true") -> Column:
        return F.avg(F.when(F.expr(among), F.expr(condition).cast("double")))

    measures = [
        F.count(F.lit(1)).alias("persons"),
        share("predicted = label").alias("accuracy"),
        share("predicted = 0", "label <> 0").alias("missed"),
        share("predicted <> 0", "label = 0").alias("false_alarm"),
    ]
    groups = F.explode(F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).alias("value")) for g in GROUPINGS]))
    by_group = counted.select("predicted", "label", groups.alias("g")).groupBy("g.grouping", "g.value").agg(*measures)
    whole = counted.agg(*measures).select(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("value"), "*")
    return by_group.union(whole)


# Reference SQL (DuckDB) for the jobs above.

PREDICTION_HISTORY_SQL = f"""
WITH u AS (SELECT *, row_number() OVER w AS n, lag(predicted_disorder_name) OVER w AS b
           FROM (SELECT * EXCLUDE (person_id), id AS person_id FROM ({IDENTIFIED_ROWS_SQL}) WHERE id <> -1)
           WINDOW w AS (PARTITION BY person_id ORDER BY modified_at, file_path, line_no)),
s AS (SELECT *, sum(CASE WHEN n = 1 OR predicted_disorder_name IS DISTINCT FROM b THEN 1 ELSE 0 END)
                OVER (PARTITION BY person_id ORDER BY n) AS stretch_no FROM u)
SELECT person_id, CAST(stretch_no AS BIGINT) AS stretch_no, any_value(predicted_disorder_name) AS predicted_disorder_name,
       min(modified_at) AS first_at, max(modified_at) AS last_at, count(*) AS predictions
FROM s GROUP BY 1, 2
"""

QUALITY_BY_GROUP_SQL = f"""
WITH p AS (SELECT person_id, TRY_CAST(trim(predicted_disorder_index, ' ') AS INTEGER) AS predicted FROM ({LATEST_PER_PERSON_SQL})
           WHERE trim(predicted_disorder_index, ' ') IN ('0', '1', '2')),
l AS (SELECT DISTINCT person_id, code FROM ({ENCODE_LABEL_FIXED_SQL}) WHERE code <> -1),
h AS (SELECT DISTINCT person_id, gender, occupation, bmi_category FROM health_survey),
c AS (SELECT * FROM p JOIN l USING (person_id) JOIN h USING (person_id)),
g AS (SELECT 'gender' AS grouping_, gender AS value_, * FROM c UNION ALL SELECT 'occupation', occupation, * FROM c
      UNION ALL SELECT 'bmi_category', bmi_category, * FROM c UNION ALL SELECT 'all', NULL, * FROM c)
SELECT grouping_, value_, count(*) AS persons, avg(CAST(predicted = code AS INTEGER)) AS accuracy,
       avg(CASE WHEN code <> 0 THEN CAST(predicted = 0 AS INTEGER) END) AS missed,
       avg(CASE WHEN code = 0 THEN CAST(predicted <> 0 AS INTEGER) END) AS false_alarm
FROM g GROUP BY 1, 2
"""
