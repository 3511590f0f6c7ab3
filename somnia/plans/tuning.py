"""Choose the logistic model's regularization by cross-validation, and refit the winner.

The folds come from the same hash of the person id that splits train from
test, so they are equal on any cluster, and test persons influence no choice.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.operators import features as FE
from somnia.operators import models as MO
from somnia.plans.training import split_rows, test_side, train_side
from somnia.session import artifact_folder, path_exists
from somnia.sources.models import model_load, model_save
from somnia.spec import HEALTH

STRENGTHS = (0.0, 0.001, 0.01, 0.1)
FOLDS = 5


def fit_strengths(train: DataFrame, strengths: tuple[float, ...]) -> dict[float, PipelineModel]:
    """One logistic pipeline per strength, all with category indices and scaling fitted on ``train``."""
    index = FE.category_frequency_index(train, HEALTH.categorical)
    estimators = {str(s): MO.logistic_multinomial().setRegParam(s) for s in strengths}
    fitted = MO.fit_pipelines(train, index, estimators, "standard")
    return {s: fitted[str(s)] for s in strengths}


def correct_share(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``accuracy`` of the model on ``rows``; no row without any."""
    hits = model.transform(rows).select((MO.predicted_code() == F.col("label")).cast("int").alias("hit"))
    return hits.agg(F.avg("hit").alias("accuracy")).where("accuracy is not null")


def fold_accuracies(train: DataFrame, strengths: tuple[float, ...] = STRENGTHS, folds: int = FOLDS) -> dict[float, list[float]]:
    """Each strength's accuracy on every fold that has rows, by models fitted on the other folds.

    ``train`` has the hash ``h`` of each person; a fold is its remainder.
    """
    fold = F.col("h") % folds
    models = MO.run_concurrently(
        {str(k): partial(fit_strengths, train.where(fold != k), strengths) for k in range(folds)}, train.sparkSession
    )
    scores = [
        correct_share(models[str(k)][s], train.where(fold == k)).withColumn("strength", F.lit(s))
        for k in range(folds)
        for s in strengths
    ]
    found: dict[float, list[float]] = {s: [] for s in strengths}
    for row in reduce(DataFrame.unionByName, scores).collect():
        found[row["strength"]].append(row["accuracy"])
    return found


def tune_logistic(rows: DataFrame, model_dir: str) -> DataFrame:
    """One row per strength with its accuracy over the folds; the winner is refitted and saved.

    The highest mean accuracy wins, ties going to the smaller strength.  The
    winner is fitted again on all train persons, saved to ``model_dir`` as one
    pipeline with its feature stages, and scored on the test persons.
    """
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        means = {s: (sum(a) / len(a), min(a)) for s, a in fold_accuracies(train_side(rows)).items()}
        best = min(means, key=lambda s: (-means[s][0], s))
        winner = fit_strengths(train_side(rows), (best,))[best]
        model_save(winner, model_dir, overwrite=True)
        tested = correct_share(winner, test_side(rows)).first()
    finally:
        rows.unpersist()
    report = [(s, *means[s], s == best, tested["accuracy"] if tested and s == best else None) for s in means]
    return rows.sparkSession.createDataFrame(
        report, "strength double, mean_accuracy double, worst_accuracy double, chosen boolean, test_accuracy double"
    )


def tune_and_refit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularization strengths of the logistic model compared on five folds; saves the refitted winner."""
    return tune_logistic(split_rows(spark, data_dir), tuned_model_path(spark, data_dir))


def tuned_model_path(spark: SparkSession, data_dir: str) -> str:
    return artifact_folder(spark, data_dir, "tuned-logistic-model")


def saved_tuned_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The tuned model saved for these tables; tuned and saved first if missing."""
    path = tuned_model_path(spark, data_dir)
    if not path_exists(spark, f"{path}/metadata/_SUCCESS"):
        tune_and_refit_logistic(spark, data_dir)
    return model_load(path)
