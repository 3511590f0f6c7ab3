"""What each model feature is worth, and whether blood pressure would add anything."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.functions.numbers import finite_double
from somnia.operators import features as FE
from somnia.operators import metrics as ME
from somnia.operators import models as MO
from somnia.operators.labels import trainable_rows
from somnia.operators.splits import keyed_split
from somnia.plans.survey import SEED, TRAIN_SHARE, survey
from somnia.plans.training import test_side, train_side
from somnia.spec import HEALTH, RecordSpec

BASE = "none"
PRESSURES = ("systolic", "diastolic")
PARALLEL_FITS = 4


def feature_sets(spec: RecordSpec = HEALTH, added: str = "blood_pressure", numbers: tuple[str, ...] = PRESSURES) -> dict[str, RecordSpec]:
    """The record specification of every compared model, by what it changes in ``spec``."""

    def without(name: str) -> RecordSpec:
        left = {kind: tuple(c for c in getattr(spec, kind) if c != name) for kind in ("numeric", "categorical")}
        return replace(spec, **left)

    fewer = {f"without {c}": without(c) for c in (*spec.numeric, *spec.categorical)}
    return {BASE: spec, **fewer, f"with {added}": replace(spec, numeric=(*spec.numeric, *numbers))}


def pressure_rows(people: DataFrame) -> DataFrame:
    """Trainable rows of the persons whose blood pressure is two whole numbers, which become features."""
    sides = F.split("blood_pressure", "/")
    numbers = {name: finite_double(F.get(sides, F.lit(i))) for i, name in enumerate(PRESSURES)}
    measured = people.where(F.col("blood_pressure").rlike(r"\A[0-9]+/[0-9]+\z")).withColumns(numbers)
    return trainable_rows(measured, replace(HEALTH, numeric=(*HEALTH.numeric, *PRESSURES)))


def scored_pairs(rows: DataFrame, change: str, spec: RecordSpec) -> DataFrame:
    """Label and prediction of every test person, by a logistic model fitted on the train persons with the features of ``spec``."""
    train = train_side(rows)
    model = MO.fit_pipeline(train, FE.category_frequency_index(train, spec.categorical), MO.logistic_multinomial(), "standard", spec)
    return model.transform(test_side(rows)).select(F.lit(change).alias("change"), "label", MO.predicted_code().alias("prediction"))


def compare_feature_sets(rows: DataFrame, sets: dict[str, RecordSpec]) -> DataFrame:
    """Accuracy and weighted F1 of each feature set on the same test persons, and its gain over the set ``none``."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = {change: partial(scored_pairs, rows, change, spec) for change, spec in sets.items()}
        pairs = reduce(DataFrame.union, MO.run_concurrently(fits, rows.sparkSession, PARALLEL_FITS).values())
        scores = {r["change"]: r for r in ME.quality_scores(ME.confusion_counts(pairs, by=["change"]), by=["change"]).collect()}
    finally:
        rows.unpersist()
    base = scores[BASE]["accuracy"] if scores else None
    report = [
        (c, scores[c]["accuracy"], scores[c]["weighted_f1"], scores[c]["accuracy"] - base) if scores else (c, None, None, None) for c in sets
    ]
    return rows.sparkSession.createDataFrame(report, "change string, accuracy double, f1_score double, gain double")


def feature_ablation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model fitted anew without each of its features, and with blood pressure."""
    rows = keyed_split(pressure_rows(survey(spark, data_dir)), HEALTH.key, SEED, TRAIN_SHARE)
    return compare_feature_sets(rows, feature_sets())
