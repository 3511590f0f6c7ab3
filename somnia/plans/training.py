"""Feature, model-fitting, scoring and evaluation jobs on the survey.

All of them start from the trainable survey rows split by the seeded hash of
the person id; category indices and scalers are fitted on the train side only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.functions.labels import decode_label
from somnia.functions.numbers import is_missing_number
from somnia.operators import features as FE
from somnia.operators import metrics as ME
from somnia.operators import models as MO
from somnia.operators.splits import TEST, TRAIN
from somnia.plans.survey import KEYED_SPLIT_SQL, TRAINABLE_ROWS_SQL, keyed_trainable, survey
from somnia.session import artifact_folder, fresh_folder, path_exists
from somnia.sources.csv import csv_scan, csv_sink
from somnia.sources.models import model_load, model_save
from somnia.spec import HEALTH

N_CLASSES = len(HEALTH.label_codes)
MODEL_NAMES = (
    "Multinomial Logistic Regression",
    "Random Forest",
    "GBT",
    "SVM",
    "Multinomial Naive Bayes",
)
REPORT_COLUMNS = (("accuracy", "Accuracy"), ("precision", "Precision"), ("recall", "Recall"), ("f1_score", "F1-Score"))


# -- shared inputs -------------------------------------------------------------


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainable rows with their keyed side."""
    return keyed_trainable(spark, data_dir)


def train_side(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("side") == TRAIN)


def test_side(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("side") == TEST)


def fitted_index(rows: DataFrame) -> DataFrame:
    """Category indices fitted on the train side."""
    return FE.category_frequency_index(train_side(rows), HEALTH.categorical)


# -- feature jobs --------------------------------------------------------------


def category_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender, occupation and BMI category values of train rows, indexed by descending count."""
    return fitted_index(split_rows(spark, data_dir)).select("column_name", "value", "n", "idx")


def category_index_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the fitted category indices; unseen and null values get the extra index."""
    rows = split_rows(spark, data_dir)
    indexer = FE.category_indexer(fitted_index(rows))
    out = indexer.transform(test_side(rows))
    return out.select(
        "person_id",
        F.col("gender_index").alias("gender_index"),
        F.col("occupation_index").alias("occupation_index"),
        F.col("bmi_category_index").alias("bmi_index"),
    )


def _feature_table(spark: SparkSession, data_dir: str, scaling: str, prefix: str) -> DataFrame:
    rows = split_rows(spark, data_dir)
    stages, vec = FE.feature_stages(train_side(rows), fitted_index(rows), scaling)
    out = PipelineModel(stages=stages).transform(rows)
    return out.select("person_id", "side", *FE.vector_columns(out, vec, [f"{prefix}{i}" for i in range(10)]))


def assembled_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten model features of every trainable row, in model order, as doubles f0..f9."""
    return _feature_table(spark, data_dir, "none", "f")


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features centred and scaled by the train mean and sample standard deviation, z0..z9."""
    return _feature_table(spark, data_dir, "standard", "z")


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features rescaled by the train minimum and maximum, m0..m9; test values not clipped."""
    return _feature_table(spark, data_dir, "minmax", "m")


# -- model fits ----------------------------------------------------------------


def fit_logistic(rows: DataFrame, index: DataFrame) -> PipelineModel:
    return MO.fit_pipeline(train_side(rows), index, MO.logistic_multinomial(), "standard")


def fit_random_forest(rows: DataFrame, index: DataFrame) -> PipelineModel:
    return MO.fit_pipeline(
        train_side(rows), index, MO.random_forest(max_bins=MO.max_bins_for(index)), "standard"
    )


def fit_gbt(rows: DataFrame, index: DataFrame, rounds: int = 100) -> PipelineModel:
    return MO.fit_pipeline(
        train_side(rows), index, MO.gbt_one_vs_rest(max_iter=rounds, max_bins=MO.max_bins_for(index)), "standard"
    )


def fit_svm(rows: DataFrame, index: DataFrame) -> PipelineModel:
    train = train_side(rows)
    return MO.fit_pipeline(train, index, MO.linear_svm_one_vs_rest(train.count(), c=1.0), "minmax")


def fit_naive_bayes(rows: DataFrame, index: DataFrame) -> PipelineModel:
    return MO.fit_naive_bayes(train_side(rows), index, smoothing=1.0, n_classes=N_CLASSES)


def _with_probabilities(scored: DataFrame) -> DataFrame:
    return scored.select(
        "person_id", "label", MO.predicted_code().alias("prediction"), *MO.probability_columns(N_CLASSES)
    )


def logistic_multinomial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised softmax regression on standardised features; every test row with p0..p2."""
    rows = split_rows(spark, data_dir)
    model = fit_logistic(rows, fitted_index(rows))
    return _with_probabilities(model.transform(test_side(rows)))


def logistic_auto_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binomial logistic regression (20 iterations) on the apnea and insomnia persons.

    Features and scaling are those fitted on all trainable train rows; labels
    1 and 2 are recoded to 0 and 1 for the fit, and ``p2`` is the
    probability of code 2.
    """
    rows = split_rows(spark, data_dir)
    stages, vec = FE.feature_stages(train_side(rows), fitted_index(rows), "standard")
    feats = PipelineModel(stages=stages).transform(rows.where(F.col("label").isin(1, 2)))
    feats = feats.withColumn("label", F.col("label") - 1).withColumn("code", F.col("label") + 1)
    fit_input = MO.sized_for_fit(train_side(feats))
    try:
        lr = MO.logistic_binomial(features=vec, max_iter=20).fit(fit_input)
    finally:
        fit_input.unpersist()
    scored = lr.transform(test_side(feats))
    p2 = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select(
        "person_id",
        F.col("code").cast("int").alias("label"),
        F.when(p2 > 0.5, 2).otherwise(1).cast("int").alias("prediction"),
        p2.alias("p2"),
    )


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree, depth-5 Gini forest on standardised features; test rows with averaged p0..p2."""
    rows = split_rows(spark, data_dir)
    model = fit_random_forest(rows, fitted_index(rows))
    return _with_probabilities(model.transform(test_side(rows)))


def gbt_one_vs_rest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 100-round boosted ensemble per class on standardised features; largest margin wins."""
    rows = split_rows(spark, data_dir)
    model = fit_gbt(rows, fitted_index(rows))
    return model.transform(test_side(rows)).select("person_id", "label", MO.predicted_code().alias("prediction"))


def linear_svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest linear SVMs (C = 1) on min-max scaled features."""
    rows = split_rows(spark, data_dir)
    model = fit_svm(rows, fitted_index(rows))
    return model.transform(test_side(rows)).select("person_id", "label", MO.predicted_code().alias("prediction"))


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form multinomial naive Bayes (smoothing 1) on min-max features clamped at 0."""
    rows = split_rows(spark, data_dir)
    model = fit_naive_bayes(rows, fitted_index(rows))
    return model.transform(test_side(rows)).select("person_id", "label", "prediction", "p0", "p1", "p2")


# -- comparison, saved model, scoring ---------------------------------------


def logistic_model_path(spark: SparkSession, data_dir: str) -> str:
    return artifact_folder(spark, data_dir, "logistic-model")


def report_path(spark: SparkSession, data_dir: str) -> str:
    return artifact_folder(spark, data_dir, "model-metrics")


def fit_all_models(rows: DataFrame, index: DataFrame, gbt_rounds: int = 100) -> dict[str, PipelineModel]:
    """The five model families fitted on the train side, keyed by report name.

    Logistic regression, random forest and GBT share one persisted copy of
    the standardised train features; the SVM fits on min-max features and
    naive Bayes is one aggregation.  The three groups, and the models within
    the first, are fitted at the same time.
    """
    train = train_side(rows)
    bins = MO.max_bins_for(index)
    n_train = train.count()
    groups = MO.run_concurrently(
        {
            "standard": lambda: MO.fit_pipelines(
                train,
                index,
                {
                    MODEL_NAMES[0]: MO.logistic_multinomial(),
                    MODEL_NAMES[1]: MO.random_forest(max_bins=bins),
                    MODEL_NAMES[2]: MO.gbt_one_vs_rest(max_iter=gbt_rounds, max_bins=bins),
                },
                "standard",
            ),
            "minmax": lambda: MO.fit_pipelines(
                train, index, {MODEL_NAMES[3]: MO.linear_svm_one_vs_rest(n_train, c=1.0)}, "minmax"
            ),
            "closed_form": lambda: {MODEL_NAMES[4]: fit_naive_bayes(rows, index)},
        },
        rows.sparkSession,
    )
    fitted = {name: model for group in groups.values() for name, model in group.items()}
    return {name: fitted[name] for name in MODEL_NAMES}


def train_and_compare(spark: SparkSession, data_dir: str, model_dir: str, report_dir: str, gbt_rounds: int = 100) -> DataFrame:
    """Fit the five model families on the train side and score them on the test side.

    The feature-bearing rows are persisted for the fits and released after.
    Predictions of all models are stacked and scored by one grouped count.
    The logistic pipeline is saved (with its feature stages) to
    ``model_dir`` and the report is written as CSV to ``report_dir``; the
    report is returned as read back from that CSV.
    """
    rows = split_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        index = fitted_index(rows).persist(StorageLevel.MEMORY_AND_DISK)
        models = fit_all_models(rows, index, gbt_rounds)
        test = test_side(rows)
        stacked = None
        for name, model in models.items():
            preds = model.transform(test).select(
                F.lit(name).alias("model"), "label", MO.predicted_code().alias("prediction")
            )
            stacked = preds if stacked is None else stacked.unionByName(preds)
        counts = ME.confusion_counts(stacked, by=["model"])
        scores = ME.quality_scores(counts, by=["model"])
        names = spark.createDataFrame([(n,) for n in MODEL_NAMES], "model string")
        report = names.join(scores, "model", "left").select(
            F.col("model").alias("Model"),
            F.col("accuracy").alias("Accuracy"),
            F.col("weighted_precision").alias("Precision"),
            F.col("weighted_recall").alias("Recall"),
            F.col("weighted_f1").alias("F1-Score"),
        )
        model_save(models[MODEL_NAMES[0]], model_dir, overwrite=True)
        csv_sink(report.coalesce(1), report_dir)
        index.unpersist()
    finally:
        rows.unpersist()
    return read_report(spark, report_dir)


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    rep = csv_scan(
        spark, report_dir, "Model string, Accuracy double, Precision double, Recall double, `F1-Score` double"
    )
    return rep.select(
        F.col("Model").alias("model"),
        F.col("Accuracy").alias("accuracy"),
        F.col("Precision").alias("precision"),
        F.col("Recall").alias("recall"),
        F.col("F1-Score").alias("f1_score"),
    )


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five classifier families fitted on the train side, with held-out accuracy and
    weighted precision, recall and F1 per model; saves the logistic pipeline and the report."""
    return train_and_compare(spark, data_dir, logistic_model_path(spark, data_dir), report_path(spark, data_dir))


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved comparison report for these tables, produced first if missing."""
    path = report_path(spark, data_dir)
    if path_exists(spark, f"{path}/_SUCCESS"):
        return read_report(spark, path)
    return train_and_compare_models(spark, data_dir)


def metrics_chart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison report as one row per model and metric, for a grouped bar chart."""
    return ME.metrics_long(model_report(spark, data_dir), ["model"], REPORT_COLUMNS)


def saved_logistic_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The logistic pipeline saved for these tables; fitted and saved first if missing."""
    path = logistic_model_path(spark, data_dir)
    if path_exists(spark, f"{path}/metadata/_SUCCESS"):
        return model_load(path)
    rows = split_rows(spark, data_dir)
    model = fit_logistic(rows, fitted_index(rows))
    model_save(model, path, overwrite=True)
    return model_load(path)


def scorable_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct persons whose numeric features are all present, labelled or not."""
    s = survey(spark, data_dir)
    ok = None
    for name in HEALTH.numeric:
        cond = ~is_missing_number(F.col(name))
        ok = cond if ok is None else ok & cond
    return s.where(ok).distinct()


def batch_score_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scorable surveyed person scored by the saved logistic pipeline."""
    model = saved_logistic_model(spark, data_dir)
    scored = model.transform(scorable_subjects(spark, data_dir))
    code = MO.predicted_code()
    return scored.select(
        "person_id",
        code.alias("prediction"),
        F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
        decode_label(code, HEALTH.label_names, HEALTH.unknown_name).alias("predicted_name"),
    )


def model_save_reload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the fitted logistic pipeline to a new folder, load it back and compare test scores."""
    rows = split_rows(spark, data_dir)
    model = fit_logistic(rows, fitted_index(rows))
    path = out_dir or fresh_folder(spark, "logistic-model")
    model_save(model, path, overwrite=False)
    loaded = model_load(path)
    test = test_side(rows).select("person_id", *HEALTH.numeric, *HEALTH.categorical, "label")
    a = model.transform(test).select(
        "person_id", MO.predicted_code().alias("prediction"), vector_to_array("probability").alias("pa")
    )
    b = loaded.transform(test).select(
        "person_id", MO.predicted_code().alias("reloaded_prediction"), vector_to_array("probability").alias("pb")
    )
    same = (F.col("prediction") == F.col("reloaded_prediction")) & F.forall(
        F.arrays_zip("pa", "pb"), lambda z: F.abs(z["pa"] - z["pb"]) <= F.lit(1e-12)
    ) & (F.size("pa") == F.size("pb"))
    return a.join(b, "person_id").select("person_id", "prediction", "reloaded_prediction", same.alias("same"))


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out (label, prediction) counts of the logistic model over codes 0-2, zeros included."""
    preds = logistic_multinomial_fit(spark, data_dir)
    counts = ME.confusion_counts(preds)
    codes = F.array(*[F.lit(c) for c, _ in HEALTH.label_names])
    grid = counts.sparkSession.range(1).select(F.explode(codes).alias("label")).select(
        "label", F.explode(codes).alias("prediction")
    )
    full = grid.join(counts, ["label", "prediction"], "left")
    return full.select(
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        decode_label(F.col("label"), HEALTH.label_names).alias("label_name"),
        decode_label(F.col("prediction"), HEALTH.label_names).alias("prediction_name"),
    )


def roc_auc_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact one-vs-rest ROC AUC of each class's logistic probability on held-out persons."""
    return ME.roc_auc_one_vs_rest(logistic_multinomial_fit(spark, data_dir), [c for c, _ in HEALTH.label_names])


# Reference SQL (DuckDB) for the deterministic jobs above.

_SPLIT_ROWS_SQL = f"""
SELECT t.*, k.side FROM ({TRAINABLE_ROWS_SQL}) t JOIN ({KEYED_SPLIT_SQL}) k USING (person_id)
"""

CATEGORY_INDEX_SQL = f"""
WITH tr AS (SELECT * FROM ({_SPLIT_ROWS_SQL}) WHERE side = 'train'),
s AS (SELECT 'gender' AS column_name, gender AS value FROM tr
      UNION ALL SELECT 'occupation', occupation FROM tr
      UNION ALL SELECT 'bmi_category', bmi_category FROM tr),
c AS (SELECT column_name, value, count(*) AS n FROM s WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) - 1 AS INTEGER) AS idx
FROM c
"""

_INDEXED_ROWS_SQL = f"""
WITH r AS ({_SPLIT_ROWS_SQL}), i AS ({CATEGORY_INDEX_SQL}),
k AS (SELECT column_name, count(*) AS k FROM i GROUP BY 1)
SELECT r.*,
  CAST(coalesce(gi.idx, (SELECT k FROM k WHERE column_name = 'gender')) AS DOUBLE) AS gender_index,
  CAST(coalesce(oi.idx, (SELECT k FROM k WHERE column_name = 'occupation')) AS DOUBLE) AS occupation_index,
  CAST(coalesce(bi.idx, (SELECT k FROM k WHERE column_name = 'bmi_category')) AS DOUBLE) AS bmi_index
FROM r
LEFT JOIN i gi ON gi.column_name = 'gender' AND gi.value = r.gender
LEFT JOIN i oi ON oi.column_name = 'occupation' AND oi.value = r.occupation
LEFT JOIN i bi ON bi.column_name = 'bmi_category' AND bi.value = r.bmi_category
"""

CATEGORY_INDEX_APPLY_SQL = f"""
SELECT person_id, gender_index, occupation_index, bmi_index FROM ({_INDEXED_ROWS_SQL}) WHERE side = 'test'
"""

_F = (
    "CAST(age AS DOUBLE)", "sleep_duration", "CAST(quality_of_sleep AS DOUBLE)",
    "CAST(physical_activity_level AS DOUBLE)", "CAST(stress_level AS DOUBLE)", "CAST(heart_rate AS DOUBLE)",
    "CAST(daily_steps AS DOUBLE)", "gender_index", "occupation_index", "bmi_index",
)

ASSEMBLED_FEATURES_SQL = f"""
SELECT person_id, side, {', '.join(f'{e} AS f{i}' for i, e in enumerate(_F))} FROM ({_INDEXED_ROWS_SQL})
"""

STANDARD_FEATURES_SQL = f"""
WITH a AS ({ASSEMBLED_FEATURES_SQL}),
s AS (SELECT {', '.join(f'avg(f{i}) AS mu{i}, stddev_samp(f{i}) AS sd{i}' for i in range(10))} FROM a WHERE side = 'train')
SELECT person_id, side,
  {', '.join(f'CASE WHEN sd{i} = 0 OR sd{i} IS NULL THEN 0.0 ELSE (f{i} - mu{i}) / sd{i} END AS z{i}' for i in range(10))}
FROM a, s
"""

_MINMAX_STATS = ", ".join(f"min(f{i}) AS lo{i}, max(f{i}) AS hi{i}" for i in range(10))

MINMAX_FEATURES_SQL = f"""
WITH a AS ({ASSEMBLED_FEATURES_SQL}),
s AS (SELECT {_MINMAX_STATS} FROM a WHERE side = 'train')
SELECT person_id, side,
  {', '.join(f'CASE WHEN hi{i} = lo{i} THEN 0.0 ELSE (f{i} - lo{i}) / (hi{i} - lo{i}) END AS m{i}' for i in range(10))}
FROM a, s
"""

NAIVE_BAYES_SQL = f"""
WITH a AS ({ASSEMBLED_FEATURES_SQL}),
lab AS (SELECT person_id, label FROM ({TRAINABLE_ROWS_SQL})),
s AS (SELECT {_MINMAX_STATS} FROM a WHERE side = 'train'),
m AS (SELECT a.person_id, a.side, lab.label,
        {', '.join(f'greatest(CASE WHEN hi{i} = lo{i} THEN 0.0 ELSE (f{i} - lo{i}) / (hi{i} - lo{i}) END, 0.0) AS m{i}' for i in range(10))}
      FROM a JOIN lab USING (person_id), s),
tr AS (SELECT * FROM m WHERE side = 'train'),
cls AS (SELECT label AS c, count(*) AS n, {', '.join(f'sum(m{i}) AS s{i}' for i in range(10))} FROM tr GROUP BY 1),
tot AS (SELECT sum(n) AS total FROM cls),
th AS (SELECT c, ln(n / total) AS prior,
        {', '.join(f'ln((s{i} + 1) / ({" + ".join(f"s{j}" for j in range(10))} + 10)) AS t{i}' for i in range(10))}
       FROM cls, tot),
sc AS (SELECT m.person_id, m.label, th.c, th.prior + {' + '.join(f'm.m{i} * th.t{i}' for i in range(10))} AS s
       FROM m, th WHERE m.side = 'test'),
mx AS (SELECT person_id, max(s) AS top FROM sc GROUP BY 1),
pr AS (SELECT sc.*, mx.top, exp(sc.s - mx.top) / sum(exp(sc.s - mx.top)) OVER (PARTITION BY sc.person_id) AS p
       FROM sc JOIN mx USING (person_id))
SELECT person_id, label, CAST(min(CASE WHEN s = top THEN c END) AS INTEGER) AS prediction,
  coalesce(max(CASE WHEN c = 0 THEN p END), 0.0) AS p0,
  coalesce(max(CASE WHEN c = 1 THEN p END), 0.0) AS p1,
  coalesce(max(CASE WHEN c = 2 THEN p END), 0.0) AS p2
FROM pr GROUP BY person_id, label
"""
