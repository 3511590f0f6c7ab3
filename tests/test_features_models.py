"""Feature stages and classifiers on small tables built by the tests."""

from __future__ import annotations

import math
import random

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from somnia.operators import features as FE
from somnia.operators import models as MO
from somnia.plans.tuning import STRENGTHS, tune_logistic
from somnia.session import fresh_folder
from somnia.sources.models import model_load
from somnia.spec import HEALTH


def test_frequency_index_orders_ties_by_value(spark):
    rows = [("b",)] * 3 + [("a",)] * 3 + [("c",)] * 5 + [("B",)] * 3 + [(None,)] * 9
    df = spark.createDataFrame(rows, "x string")
    idx = {r.value: (r.n, r.idx) for r in FE.category_frequency_index(df, ["x"]).collect()}
    assert idx == {"c": (5, 0), "B": (3, 1), "a": (3, 2), "b": (3, 3)}


def subject_rows(spark, n=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = i % 3
        rows.append(
            (
                i,
                30 + 10 * label + rnd.randint(0, 3),
                5.0 + label + rnd.random(),
                4 + label,
                30 + 20 * label + rnd.randint(0, 5),
                3 + label,
                60 + 5 * label,
                3000 + 2000 * label + rnd.randint(0, 100),
                ["Male", "Female"][i % 2],
                ["Nurse", "Teacher", "Doctor"][label] if i % 10 else None,
                ["Normal", "Obese", "Overweight"][(label + i) % 3],
                label,
                "train" if i % 5 else "test",
            )
        )
    schema = (
        "person_id long, age int, sleep_duration double, quality_of_sleep int, physical_activity_level int, "
        "stress_level int, heart_rate int, daily_steps int, gender string, occupation string, "
        "bmi_category string, label int, side string"
    )
    return spark.createDataFrame(rows, schema)


def test_indexer_gives_unseen_and_null_the_extra_index(spark):
    train = spark.createDataFrame([("Male", "Nurse", "Normal")] * 2 + [("Female", "Nurse", "Obese")], "gender string, occupation string, bmi_category string")
    index = FE.category_frequency_index(train, HEALTH.categorical)
    test = spark.createDataFrame([("male", None, "Obese")], "gender string, occupation string, bmi_category string")
    r = FE.category_indexer(index).transform(test).first()
    assert (r.gender_index, r.occupation_index, r.bmi_category_index) == (2.0, 1.0, 1.0)


def test_standard_and_minmax_scaling(spark):
    train = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    asm = FE.assembler(["a", "b"])
    scaler = FE.fit_standard_scaler(asm.transform(train))
    # Sample deviation of (1, 3) is sqrt(2); a constant feature gives 0.
    z = [r[0].toArray().tolist() for r in scaler.transform(asm.transform(train)).select(FE.SCALED).collect()]
    assert all(abs(x - y) < 1e-9 for x, y in zip(z[0], [-0.7071067811865475, 0.0]))
    mm = FE.fit_minmax_stage(train, ["a", "b"])
    test = spark.createDataFrame([(0.0, 5.0), (5.0, 7.0)], "a double, b double")
    got = [(r.m_a, r.m_b) for r in mm.transform(test).collect()]
    assert got == [(-0.5, 0.0), (2.0, 0.0)]


def test_naive_bayes_matches_closed_form(spark):
    df = subject_rows(spark)
    train = df.where("side = 'train'")
    index = FE.category_frequency_index(train, HEALTH.categorical)
    model = MO.fit_naive_bayes(train, index)
    stages = model.stages
    feats = PipelineModel(stages=stages[:2]).transform(df)
    cols = [f"m_{c}" for c in FE.feature_columns()]
    tr = [([r[c] for c in cols], r.label) for r in feats.where("side = 'train'").collect()]
    classes = sorted({y for _, y in tr})
    prior = {c: sum(1 for _, y in tr if y == c) / len(tr) for c in classes}
    sums = {c: [sum(x[j] for x, y in tr if y == c) for j in range(10)] for c in classes}
    theta = {c: [math.log((s + 1) / (sum(sums[c]) + 10)) for s in sums[c]] for c in classes}
    out = model.transform(df.where("side = 'test'")).collect()
    fe = {r.person_id: [r[c] for c in cols] for r in feats.where("side = 'test'").collect()}
    for r in out:
        x = fe[r.person_id]
        s = {c: math.log(prior[c]) + sum(xj * t for xj, t in zip(x, theta[c])) for c in classes}
        m = max(s.values())
        z = sum(math.exp(v - m) for v in s.values())
        for c in classes:
            assert abs(r[f"p{c}"] - math.exp(s[c] - m) / z) < 1e-9
        assert r.prediction == min(c for c in classes if s[c] == m)


def test_models_learn_a_separable_table(spark):
    df = subject_rows(spark)
    train = df.where("side = 'train'")
    test = df.where("side = 'test'")
    index = FE.category_frequency_index(train, HEALTH.categorical)
    n = train.count()
    fits = [
        MO.fit_pipeline(train, index, MO.logistic_multinomial(), "standard"),
        MO.fit_pipeline(train, index, MO.random_forest(num_trees=10, max_bins=MO.max_bins_for(index)), "standard"),
        MO.fit_pipeline(train, index, MO.gbt_one_vs_rest(max_iter=5), "standard"),
        MO.fit_pipeline(train, index, MO.linear_svm_one_vs_rest(n), "minmax"),
        MO.fit_naive_bayes(train, index),
    ]
    for model in fits:
        acc = model.transform(test).select((F.col("prediction").cast("int") == F.col("label")).cast("int").alias("ok")).agg(F.avg("ok")).first()[0]
        assert acc > 0.5, (model.stages[-1], acc)


def test_shared_concurrent_fits_equal_separate_fits(spark):
    df = subject_rows(spark)
    train = df.where("side = 'train'")
    test = df.where("side = 'test'")
    index = FE.category_frequency_index(train, HEALTH.categorical)
    bins = MO.max_bins_for(index)

    def estimators():
        return {
            "lr": MO.logistic_multinomial(),
            "rf": MO.random_forest(num_trees=10, max_bins=bins),
            "gbt": MO.gbt_one_vs_rest(max_iter=3, max_bins=bins),
        }

    shared = MO.fit_pipelines(train, index, estimators(), "standard")
    for name, est in estimators().items():
        alone = MO.fit_pipeline(train, index, est, "standard")
        a = shared[name].transform(test).select("person_id", "prediction").orderBy("person_id").collect()
        b = alone.transform(test).select("person_id", "prediction").orderBy("person_id").collect()
        assert a == b, name


def test_run_concurrently_returns_every_result_and_raises_failures():
    out = MO.run_concurrently({"a": lambda: 1, "b": lambda: 2, "c": lambda: 3})
    assert out == {"a": 1, "b": 2, "c": 3}

    def boom():
        raise ValueError("fit failed")

    try:
        MO.run_concurrently({"a": lambda: 1, "b": boom})
    except ValueError as exc:
        assert "fit failed" in str(exc)
    else:
        raise AssertionError("the failure was swallowed")


def test_fit_partitions_follow_the_data_alone():
    assert [MO.fit_partitions(n) for n in (0, 24_000, 10**9)] == [1, 1, 2_000]


def test_forest_is_the_same_however_its_input_is_dealt(spark):
    rows = [(i, i % 3, float(i % 7), float((i * 31) % 11)) for i in range(600)]
    df = spark.createDataFrame(rows, "person_id long, label int, age double, heart_rate double")
    trees = []
    for parts in (1, 7):
        data = VectorAssembler(inputCols=["age", "heart_rate"], outputCol="scaled").transform(df.repartition(parts))
        trees.append(MO.random_forest(features="scaled").fit(MO.sized_for_fit(data)).toDebugString.split("\n", 1)[1])
    assert trees[0] == trees[1]



def test_concurrent_tasks_run_in_their_own_scheduler_pools(spark):
    sc = spark.sparkContext
    out = MO.run_concurrently(
        {name: (lambda: sc.getLocalProperty("spark.scheduler.pool")) for name in ("forest", "boosting")}, spark
    )
    assert out == {"forest": "forest", "boosting": "boosting"}


def test_tuning_picks_one_strength_and_saves_its_model(spark):
    rows = subject_rows(spark).withColumn("h", F.col("person_id") * 7)
    path = fresh_folder(spark, "tuned")
    report = sorted(tune_logistic(rows, path).collect())
    assert tuple(r.strength for r in report) == STRENGTHS
    (best,) = (r for r in report if r.chosen)
    assert best.mean_accuracy == max(r.mean_accuracy for r in report)
    assert all(r.worst_accuracy <= r.mean_accuracy and (r.test_accuracy is None) != r.chosen for r in report)
    scored = model_load(path).transform(rows.where("side = 'test'"))
    right = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0]
    # Half of the test persons have no occupation, which no train person lacks; each label is a third of them.
    assert right == best.test_accuracy > 1 / 3
