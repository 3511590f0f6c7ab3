"""Survey clean-up before training: one spelling for each category and label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnia.functions.text import WHITESPACE_CLASS
from somnia.operators.labels import distinct_subjects
from somnia.operators.spellings import replace_spellings, spelling_changes
from somnia.plans.survey import survey
from somnia.session import fresh_folder, stored

SPELLED_COLUMNS = ("gender", "occupation", "bmi_category", "sleep_disorder")


def harmonize_survey_spellings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per person, every category and label in its most frequent spelling.

    Training knows labels only by their exact text and gives each spelling of
    a category an index of its own, so ``insomnia`` loses a row and ``nurse ``
    splits a category.  Writes ``out_dir/survey``, and for review
    ``out_dir/spellings``: each replaced text, its replacement and how many
    persons had it.  Both folders must be new; by default they are made under
    the shared root.
    """
    people = stored(distinct_subjects(survey(spark, data_dir)), "survey-people")
    out = out_dir or fresh_folder(spark, "harmonized-survey")
    spelling_changes(people, SPELLED_COLUMNS).write.parquet(f"{out}/spellings")
    changes = spark.read.schema("column_name string, value string, replacement string, n long").parquet(f"{out}/spellings")
    harmonized = replace_spellings(people, changes, SPELLED_COLUMNS)
    harmonized.write.parquet(f"{out}/survey")
    return spark.read.schema(harmonized.schema).parquet(f"{out}/survey")


# Reference SQL (DuckDB).


def _usual_sql(column: str) -> str:
    """Every stored text of a column with its value's most frequent spelling."""
    key = f"lower(trim(regexp_replace({column}, '{WHITESPACE_CLASS}+', ' ', 'g'), ' '))"
    return f"""
SELECT {column} AS text, CASE WHEN k <> '' THEN first_value({column}) OVER (PARTITION BY k ORDER BY n DESC, {column}) END AS usual
FROM (SELECT {column}, {key} AS k, count(*) AS n FROM p WHERE {column} IS NOT NULL GROUP BY 1, 2)"""


HARMONIZED_SURVEY_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM health_survey)
SELECT p.* REPLACE ({', '.join(f'{c}_.usual AS {c}' for c in SPELLED_COLUMNS)}),
       list_filter([{', '.join(f"CASE WHEN p.{c} IS DISTINCT FROM {c}_.usual THEN '{c}' END" for c in SPELLED_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS changed
FROM p {' '.join(f'LEFT JOIN ({_usual_sql(c)}) {c}_ ON p.{c} = {c}_.text' for c in SPELLED_COLUMNS)}
"""
