"""Laws that tie jobs together, on the smallest tables, and properties of their plans."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from somnia.plans import forms, intake, logs, survey, training


def test_dictionary_codes_equal_encoded_codes(spark, small_dir):
    a = sorted((r.person_id, r.code) for r in survey.apply_label_dictionary(spark, small_dir).collect())
    b = sorted((r.person_id, r.sleep_disorder_index) for r in survey.encoded_survey(spark, small_dir).collect())
    assert a == b


def test_decode_matches_python_json(spark, small_dir):
    # Brute force: Python's json module (which accepts bare NaN) on every record.
    topic = spark.read.parquet(f"{small_dir}/topic_messages.parquet").select("partition", "offset", "value").collect()
    spec = {"Person ID": ("person_id", int), "Age": ("age", int), "Sleep Duration": ("sleep_duration", float),
            "Quality of Sleep": ("quality_of_sleep", int), "Physical Activity Level": ("physical_activity_level", float),
            "Stress Level": ("stress_level", int), "BMI Category": ("bmi_category", str), "Gender": ("gender", str),
            "Occupation": ("occupation", str), "Heart Rate": ("heart_rate", int), "Daily Steps": ("daily_steps", int),
            "Sleep Disorder Index": ("sleep_disorder_index", int)}
    want = {}
    for r in topic:
        out = {name: None for name, _ in spec.values()}
        try:
            obj = json.loads(bytes(r.value).decode("utf-8")) if r.value else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            for key, (name, kind) in spec.items():
                v = obj.get(key)
                if kind is int and isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31:
                    out[name] = v
                elif kind is float and isinstance(v, (int, float)) and not isinstance(v, bool):
                    out[name] = float(v)
                elif kind is str and isinstance(v, str):
                    out[name] = v
                elif kind is str and isinstance(v, float) and math.isnan(v):
                    out[name] = "NaN"
                elif kind is str and isinstance(v, int) and not isinstance(v, bool):
                    out[name] = str(v)
        want[(r.partition, r.offset)] = out
    got = {(r.partition, r.offset): r.asDict() for r in intake.decode_topic_messages(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        for name, v in w.items():
            if name == "person_id" and v is not None and v >= 2**31:
                continue
            gv = g[name]
            if isinstance(v, float) and math.isnan(v):
                assert isinstance(gv, float) and math.isnan(gv), (k, name)
            else:
                assert gv == v, (k, name, gv, v)


def test_scorable_plus_rejects_cover_records(spark, small_dir):
    total = intake.decode_topic_messages(spark, small_dir).count()
    assert intake.scorable_messages(spark, small_dir).count() + intake.message_reject_report(spark, small_dir).count() == total


def test_replayed_messages_decode_back(spark, small_dir):
    back = intake.survey_json_round_trip(spark, small_dir).collect()
    enc = survey.encoded_survey(spark, small_dir).collect()
    def key(r):
        return repr(tuple(None if isinstance(x, float) and math.isnan(x) else (float(x) if k == "physical_activity_level" and x is not None else x)
                          for k, x in r.asDict().items()))
    assert sorted(map(key, back)) == sorted(map(key, enc))
    for r in intake.replay_survey_messages(spark, small_dir).limit(50).collect():
        json.loads(r.value)


def test_latest_for_person_is_row_of_latest_per_person(spark, small_dir):
    one = logs.latest_prediction_for_person(spark, small_dir).collect()
    per = {r.person_id: r for r in logs.latest_prediction_per_person(spark, small_dir).collect()}
    assert len(one) == 1
    r = per[7]
    assert (one[0].file_path, one[0].line_no, one[0].predicted_disorder_name) == (r.file_path, r.line_no, r.predicted_disorder_name)


def test_log_lines_parse_back(spark, small_dir):
    from somnia.functions.text import parse_log_name
    lines = logs.submission_log_lines_from_lookups(spark, small_dir)
    per = {r.person_id: r.predicted_disorder_name for r in logs.latest_prediction_per_person(spark, small_dir).collect()}
    subs = {r.submission_id: r.person_id for r in forms.normalize_form_submissions(spark, small_dir).collect()}
    for r in lines.select("submission_id", parse_log_name(F.col("line")).alias("name")).collect():
        assert r.name == (per[subs[r.submission_id]] or "N/A").strip()


def test_submit_messages_agree_with_validation(spark, small_dir):
    out = {r.submission_id: r for r in forms.submit_form_messages(spark, small_dir).collect()}
    ok = {r.submission_id for r in forms.normalize_form_submissions(spark, small_dir).collect()}
    assert {k for k, r in out.items() if r.accepted} == ok
    for k, r in out.items():
        if r.accepted:
            msg = json.loads(r.message)
            assert msg["Sleep Disorder Index"] == 0 and not r.errors
        else:
            assert r.message is None and r.errors


def test_no_python_evaluation_in_plans(spark, small_dir):
    for job in (logs.latest_prediction_per_person, forms.validate_form_submissions, intake.decode_topic_messages,
                survey.holdout_overlap_audit, training.standard_scale_features):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan, job.__name__


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = logs.person_prediction_rows(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan
    rows_scan = [line for line in plan.splitlines() if "prediction_rows" in line]
    assert rows_scan and all("stamp" not in line for line in rows_scan)


def _test_persons(spark, small_dir):
    rows = training.split_rows(spark, small_dir)
    return {r.person_id: r.label for r in training.test_side(rows).select("person_id", "label").collect()}


def test_holdout_confusion_counts_cover_test_persons(spark, small_dir):
    persons = _test_persons(spark, small_dir)
    cells = training.holdout_confusion_matrix(spark, small_dir).collect()
    assert sorted((r.label, r.prediction) for r in cells) == [(a, b) for a in range(3) for b in range(3)]
    assert sum(r.n for r in cells) == len(persons)
    for code in range(3):
        assert sum(r.n for r in cells if r.label == code) == sum(1 for v in persons.values() if v == code)
    names = {0: "No Disorder", 1: "Sleep Apnea", 2: "Insomnia"}
    assert all(r.label_name == names[r.label] and r.prediction_name == names[r.prediction] for r in cells)


def test_roc_auc_equals_brute_force_pair_count(spark, small_dir):
    preds = training.logistic_multinomial_fit(spark, small_dir).collect()
    got = {r["class"]: r for r in training.roc_auc_holdout(spark, small_dir).collect()}
    for c in range(3):
        pos = [r[f"p{c}"] for r in preds if r.label == c]
        neg = [r[f"p{c}"] for r in preds if r.label != c]
        if not pos or not neg:
            assert c not in got
            continue
        wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
        assert got[c].positives == len(pos) and got[c].negatives == len(neg)
        assert abs(got[c].auc - wins / (len(pos) * len(neg))) < 1e-9


def test_comparison_report_laws(spark, small_dir):
    from somnia.session import fresh_folder

    model_dir, report_dir = fresh_folder(spark, "model"), fresh_folder(spark, "report")
    report = training.train_and_compare(spark, small_dir, model_dir, report_dir, gbt_rounds=5).collect()
    assert [r.model for r in report] == list(training.MODEL_NAMES)
    for r in report:
        for v in (r.accuracy, r.precision, r.recall, r.f1_score):
            assert v is not None and 0.0 <= v <= 1.0
        assert abs(r.recall - r.accuracy) < 1e-12
    header = spark.read.text(report_dir).first().value
    assert header == "Model,Accuracy,Precision,Recall,F1-Score"
    chart = training.ME.metrics_long(training.read_report(spark, report_dir), ["model"], training.REPORT_COLUMNS).collect()
    assert len(chart) == 20
    by = {(r.model, r.metric): r.score for r in chart}
    assert all(by[(m, "Recall")] == by[(m, "Accuracy")] for m in training.MODEL_NAMES)


def test_batch_scores_agree_with_holdout_predictions(spark, small_dir):
    scored = {r.person_id: r for r in training.batch_score_survey(spark, small_dir).collect()}
    names = {0: "No Disorder", 1: "Sleep Apnea", 2: "Insomnia"}
    assert all(r.predicted_name == names[r.prediction] for r in scored.values())
    held = training.logistic_multinomial_fit(spark, small_dir).collect()
    assert held and all(scored[r.person_id].prediction == r.prediction for r in held)


def test_binomial_fit_beats_the_majority_class(spark, small_dir):
    out = training.logistic_auto_fit(spark, small_dir).collect()
    assert out and all(r.prediction == (2 if r.p2 > 0.5 else 1) for r in out)
    rows = training.split_rows(spark, small_dir)
    train = [r.label for r in training.train_side(rows).where("label IN (1, 2)").select("label").collect()]
    top = max((1, 2), key=train.count)
    accuracy = sum(r.prediction == r.label for r in out) / len(out)
    assert accuracy > sum(r.label == top for r in out) / len(out)


def test_fits_beat_the_majority_class(spark, small_dir):
    rows = training.split_rows(spark, small_dir)
    train = [r.label for r in training.train_side(rows).select("label").collect()]
    top = max(set(train), key=train.count)
    for fit in (
        training.logistic_multinomial_fit,
        training.random_forest_fit,
        training.gbt_one_vs_rest_fit,
        training.linear_svm_fit,
    ):
        out = fit(spark, small_dir).collect()
        accuracy = sum(r.prediction == r.label for r in out) / len(out)
        majority = sum(r.label == top for r in out) / len(out)
        assert accuracy > majority, (fit.__name__, accuracy, majority)
        if "p0" in out[0].asDict():
            for r in out:
                probs = (r.p0, r.p1, r.p2)
                assert abs(sum(probs) - 1.0) < 1e-9
                assert probs[r.prediction] == max(probs)


def test_round_trip_logs_every_accepted_submission(spark, small_dir):
    from somnia.functions.text import parse_log_name
    from somnia.plans import roundtrip

    out = roundtrip.form_submission_round_trip(spark, small_dir)
    rows = out.withColumn("parsed", parse_log_name(F.col("line"), "Predicted:")).collect()
    accepted = {r.submission_id for r in forms.normalize_form_submissions(spark, small_dir).collect()}
    # Every accepted submission is scorable, and the files the stream writes are the newest.
    assert {r.submission_id for r in rows} == accepted
    assert all(r.parsed == r.predicted_disorder_name for r in rows)
    assert {r.predicted_disorder_name for r in rows} <= {"No Disorder", "Sleep Apnea", "Insomnia"}
    assert all(f"User ID {r.person_id} " in r.line for r in rows)


def test_message_category_indices_equal_a_lookup_in_the_fitted_index(spark, small_dir):
    fitted = training.category_frequency_index(spark, small_dir).collect()
    index = {}
    for r in fitted:
        index.setdefault(r.column_name, {})[r.value] = r.idx
    records = {(r.partition, r.offset): r for r in intake.scorable_messages(spark, small_dir).collect()}
    got = intake.message_category_indices(spark, small_dir).collect()
    assert len(got) == len(records)
    for r in got:
        rec = records[(r.partition, r.offset)]
        for column, value in (("gender", r.gender_index), ("occupation", r.occupation_index), ("bmi_category", r.bmi_index)):
            known = index[column]
            assert value == float(known.get(getattr(rec, column), len(known)))


def test_reloaded_model_scores_every_test_person_identically(spark, small_dir):
    out = training.model_save_reload(spark, small_dir).collect()
    assert {r.person_id for r in out} == set(_test_persons(spark, small_dir))
    assert all(r.same and r.prediction == r.reloaded_prediction for r in out)


def test_random_split_sizes_and_repeatability(spark, small_dir):
    persons = {r.person_id for r in survey.trainable_survey_rows(spark, small_dir).collect()}
    first = survey.random_split_80_20(spark, small_dir).collect()
    again = survey.random_split_80_20(spark, small_dir).collect()
    sides = {r.person_id: r.side for r in first}
    assert len(first) == len(sides) == len(persons) and set(sides) == persons
    assert set(sides.values()) <= {"train", "test"}
    n = len(persons)
    train = sum(1 for s in sides.values() if s == "train")
    assert abs(train - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1
    assert sides == {r.person_id: r.side for r in again}
