"""Classifiers: five families, each fitted as one ``PipelineModel`` with its feature stages.

* multinomial and binomial logistic regression (unregularised)
* random forest (100 trees, depth 5, Gini)
* one-vs-rest gradient-boosted trees (one 100-round ensemble per class)
* one-vs-rest linear SVM with penalty C, on min-max scaled features
* multinomial naive Bayes with additive smoothing, in closed form

All fits are distributed Spark ML (or Spark SQL) jobs; only fitted
parameters, whose size depends on the number of features and classes, come
back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnia.operators.features import SCALED, feature_stages
from somnia.spec import HEALTH, RecordSpec

LABEL = "label"
SEED = 42

T = TypeVar("T")


def logistic_multinomial(features: str = SCALED, max_iter: int = 50) -> LogisticRegression:
    """Softmax regression with intercepts and no regularisation."""
    return LogisticRegression(
        featuresCol=features,
        labelCol=LABEL,
        family="multinomial",
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
    )


def logistic_binomial(features: str = SCALED, max_iter: int = 20) -> LogisticRegression:
    """Binary logistic regression with intercept and no regularisation."""
    return LogisticRegression(
        featuresCol=features,
        labelCol=LABEL,
        family="binomial",
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
    )


def random_forest(
    features: str = SCALED, num_trees: int = 100, max_depth: int = 5, max_bins: int = 32, seed: int = SEED
) -> RandomForestClassifier:
    """Random forest with Gini impurity; ``max_bins`` must exceed every category count."""
    return RandomForestClassifier(
        featuresCol=features,
        labelCol=LABEL,
        numTrees=num_trees,
        maxDepth=max_depth,
        impurity="gini",
        maxBins=max_bins,
        seed=seed,
    )


def gbt_one_vs_rest(
    features: str = SCALED, max_iter: int = 100, seed: int = SEED, parallelism: int = 3, max_bins: int = 32
) -> OneVsRest:
    """One boosted-tree ensemble per class; the class of largest margin wins.

    The feature column is set on ``OneVsRest`` itself, which overrides its
    inner classifier's column.  Classes are fitted ``parallelism`` at a time.
    """
    gbt = GBTClassifier(maxIter=max_iter, seed=seed, maxBins=max_bins)
    return OneVsRest(classifier=gbt, featuresCol=features, labelCol=LABEL, parallelism=parallelism)


def linear_svm_one_vs_rest(n_train: int, c: float = 1.0, features: str = SCALED, parallelism: int = 3) -> OneVsRest:
    """One-vs-rest linear SVMs minimising ``0.5 |w|^2 + C * sum(hinge)``.

    Spark's ``LinearSVC`` minimises ``mean(hinge) + regParam / 2 * |w|^2``,
    the same problem with ``regParam = 1 / (C * n)``.
    """
    svc = LinearSVC(regParam=1.0 / (c * max(n_train, 1)), standardization=False, maxIter=100, fitIntercept=True)
    return OneVsRest(classifier=svc, featuresCol=features, labelCol=LABEL, parallelism=parallelism)


def max_bins_for(index: DataFrame, floor: int = 32) -> int:
    """Enough tree bins for every category index, the unseen index included."""
    row = index.groupBy("column_name").count().agg(F.max("count").alias("m")).collect()[0]
    return max(floor, int(row["m"] or 0) + 1)


# Training rows per partition of an iterative fit's input (about 100 MB of
# feature rows).  Each pass over the input runs one task per partition, and
# task overhead dominates the many cheap passes of these fits.
ROWS_PER_PARTITION = 500_000


def fit_partitions(n: int) -> int:
    """Partitions for an iterative fit over ``n`` rows: a matter of the data, never of the cores."""
    return max(1, math.ceil(n / ROWS_PER_PARTITION))


def sized_for_fit(df: DataFrame, key: str = HEALTH.key) -> DataFrame:
    """The fit input in ``fit_partitions`` partitions, persisted; the caller unpersists it.

    Rows are placed and ordered by their key, so a seeded fit that samples by
    partition gives the same model on any cluster.
    """
    target = fit_partitions(df.count())
    keys = [key] if key in df.columns else []
    sized = df.repartition(target, *keys)
    return (sized.sortWithinPartitions(*keys) if keys else sized).persist(StorageLevel.MEMORY_AND_DISK)


def run_concurrently(
    tasks: Mapping[str, Callable[[], T]], spark: SparkSession | None = None, max_workers: int | None = None
) -> dict[str, T]:
    """Run independent driver-side tasks (each submitting its own Spark jobs) at once.

    Iterative fits spend most of each iteration on small jobs and driver
    round trips, which leaves executors idle; running several fits at once
    keeps them busy.  Threads inherit the caller's local properties (job
    group, tags), and each task's jobs run in a scheduler pool named after
    the task, so with ``spark.scheduler.mode=FAIR`` the tasks share the
    cluster instead of queueing behind one another's wide jobs.  The first
    failure is raised after every task has ended.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    session = spark or SparkSession.getActiveSession()

    def inherit(task: Callable[[], T]) -> Callable[[], T]:
        # A fresh wrapper per task: each copies the caller's local properties
        # into its own object, so one task's pool does not leak into another.
        if session is None:
            return inheritable_thread_target(task)
        return inheritable_thread_target(session)(task)

    def in_pool(name: str, task: Callable[[], T]) -> Callable[[], T]:
        def run() -> T:
            if session is not None:
                session.sparkContext.setLocalProperty("spark.scheduler.pool", name)
            return task()

        return run

    with ThreadPoolExecutor(max_workers=max_workers or len(tasks)) as pool:
        futures = {name: pool.submit(inherit(in_pool(name, task))) for name, task in tasks.items()}
        wait(list(futures.values()))
    return {name: fut.result() for name, fut in futures.items()}


def fit_pipelines(
    train: DataFrame,
    index: DataFrame,
    estimators: Mapping[str, object],
    scaling: str = "standard",
    spec: RecordSpec = HEALTH,
) -> dict[str, PipelineModel]:
    """Fit feature stages on ``train`` once, then every estimator on their output, concurrently.

    The prepared input is sized to its volume and persisted once for all the
    fits (one copy shared by every estimator), then released.  Each result is a
    ``PipelineModel`` of the feature stages and that estimator's model,
    saved and applied as one unit.
    """
    stages, _ = feature_stages(train, index, scaling, spec)
    prepared = sized_for_fit(PipelineModel(stages=stages).transform(train))
    try:
        fitted = run_concurrently(
            {name: partial(est.fit, prepared) for name, est in estimators.items()}, train.sparkSession
        )
    finally:
        prepared.unpersist()
    return {name: PipelineModel(stages=stages + [model]) for name, model in fitted.items()}


def fit_pipeline(
    train: DataFrame,
    index: DataFrame,
    estimator,
    scaling: str = "standard",
    spec: RecordSpec = HEALTH,
) -> PipelineModel:
    """Fit feature stages on ``train`` and the estimator on their output, as one unit."""
    return fit_pipelines(train, index, {"model": estimator}, scaling, spec)["model"]


# -- naive Bayes in closed form ------------------------------------------------


def fit_naive_bayes(
    train: DataFrame,
    index: DataFrame,
    smoothing: float = 1.0,
    n_classes: int = 3,
    spec: RecordSpec = HEALTH,
) -> PipelineModel:
    """Multinomial naive Bayes on min-max features (values below 0 raised to 0).

    For class c with n_c of N train rows: prior n_c / N (unsmoothed); for
    feature j, theta_cj = (S_cj + a) / (S_c + a * d), S_cj the feature's sum
    over the class.  The fit is one grouped aggregation returning one row per
    class; scoring is a SQL stage, so the whole model saves and loads like
    any pipeline.  A class absent from training gets probability 0.
    """
    stages, _ = feature_stages(train, index, "minmax_clamped", spec)
    prepared = PipelineModel(stages=stages[:2]).transform(train)
    cols = [f"m_{c}" for c in _feature_names(spec)]
    sums = (
        prepared.groupBy(LABEL)
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(c)).alias(f"s{j}") for j, c in enumerate(cols)])
        .collect()
    )
    total = sum(r["n"] for r in sums)
    d = len(cols)
    params = {}
    for r in sums:
        s = [float(r[f"s{j}"]) for j in range(d)]
        denom = sum(s) + smoothing * d
        params[int(r[LABEL])] = (
            math.log(r["n"] / total),
            [math.log((sj + smoothing) / denom) for sj in s],
        )
    return PipelineModel(stages=stages[:2] + [naive_bayes_stage(params, cols, n_classes)])


def _feature_names(spec: RecordSpec) -> list[str]:
    return list(spec.numeric) + [spec.index_column(c) for c in spec.categorical]


def _sql_double(x: float) -> str:
    """An exact SQL double literal."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def naive_bayes_stage(params: dict[int, tuple[float, list[float]]], cols: Sequence[str], n_classes: int) -> SQLTransformer:
    """The SQL scoring stage of a fitted naive Bayes model.

    Adds ``p<c>`` (softmax of the log joint scores over train classes, 0 for
    absent classes) and ``prediction`` (largest score, ties to the smaller
    code).
    """
    classes = sorted(params)
    scores = {}
    for c in classes:
        prior, logs = params[c]
        terms = " + ".join(f"CAST(`{col}` AS DOUBLE) * {_sql_double(w)}" for col, w in zip(cols, logs))
        scores[c] = f"({_sql_double(prior)} + {terms})"
    top = f"GREATEST({', '.join(scores.values())})" if len(classes) > 1 else scores[classes[0]]
    exps = {c: f"EXP({scores[c]} - {top})" for c in classes}
    norm = " + ".join(exps.values())
    probs = [
        f"({exps[c]}) / ({norm}) AS p{c}" if c in exps else f"CAST(0.0 AS DOUBLE) AS p{c}"
        for c in range(n_classes)
    ]
    # A class wins when its score is at least every later class's score and no
    # earlier class won; so ties go to the smaller code.
    whens = []
    for i, c in enumerate(classes[:-1]):
        later = " AND ".join(f"{scores[c]} >= {scores[x]}" for x in classes[i + 1 :])
        whens.append(f"WHEN {later} THEN {c}")
    pred = f"CASE {' '.join(whens)} ELSE {classes[-1]} END" if whens else str(classes[0])
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(probs)}, CAST({pred} AS INT) AS prediction FROM __THIS__"
    )


# -- prediction outputs --------------------------------------------------------


def probability_columns(n_classes: int = 3, prob: str = "probability") -> list[Column]:
    """``p0 .. p{k-1}`` from a probability vector (null beyond its length)."""
    arr = vector_to_array(F.col(prob))
    return [F.get(arr, i).alias(f"p{i}") for i in range(n_classes)]


def predicted_code(pred: str = "prediction") -> Column:
    return F.col(pred).cast("int")
