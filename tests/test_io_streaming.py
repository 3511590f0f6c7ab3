"""CSV and model round trips, and stream jobs across a stop and restart, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from somnia.operators import features as FE
from somnia.operators import models as MO
from somnia.operators.messages import decode_distinct
from somnia.sources.csv import csv_scan, csv_scan_null_tokens, csv_sink
from somnia.sources.models import model_load, model_save
from somnia.sources.tables import PREDICTION_ROWS_SCHEMA, SURVEY_SCHEMA, TOPIC_SCHEMA
from somnia.streaming import archive, scoring, upsert
from somnia.streaming.offsets import decoded_stream
from somnia.streaming.sources import folder_stream, run_available, topic_stream
from somnia.spec import HEALTH

ODD_TEXT = ["a,b", 'say "hi"', "tab\there", "cr\rlf\n", "Ingénieure 護士", "  padded  ", "back\\slash", ""]


def survey_rows(spark):
    rows = []
    for i, text in enumerate(ODD_TEXT):
        rows.append((i, "Male", 30 + i, text, float("nan") if i == 2 else 6.5, 6, 40, 5, "Normal", None, 70, 5000, "None"))
    return spark.createDataFrame(rows, SURVEY_SCHEMA)


def test_csv_round_trip_keeps_every_value(spark):
    df = survey_rows(spark)
    out = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    csv_sink(df, out)
    back = {r.person_id: r for r in csv_scan(spark, out, SURVEY_SCHEMA).collect()}
    for r in df.collect():
        b = back[r.person_id]
        assert b.occupation == (r.occupation or None)
        if math.isnan(r.sleep_duration):
            assert math.isnan(b.sleep_duration)
        else:
            assert b.sleep_duration == r.sleep_duration
        assert b.blood_pressure is None


def test_csv_null_tokens(spark):
    df = spark.createDataFrame([("None", "1"), ("N/A", "x"), ("Insomnia", "NA")], "label string, n string")
    out = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    csv_sink(df, out)
    back = csv_scan_null_tokens(spark, out, df.schema.__class__.fromDDL("label string, n int"), ["None", "N/A", "NA"])
    assert sorted(back.collect(), key=lambda r: str(r.label)) == sorted(
        [(None, 1), (None, None), ("Insomnia", None)], key=lambda r: str(r[0])
    )


def test_model_save_refuses_overwrite_and_reloads(spark):
    train = spark.createDataFrame(
        [(i, 20 + i % 40, 5.0 + (i % 3), 5, 40 + i % 20, 3 + i % 5, 60 + i % 10, 4000 + 10 * i, "Male", "Nurse", "Normal", i % 3)
         for i in range(120)],
        "person_id long, age int, sleep_duration double, quality_of_sleep int, physical_activity_level int, stress_level int, "
        "heart_rate int, daily_steps int, gender string, occupation string, bmi_category string, label int",
    )
    index = FE.category_frequency_index(train, HEALTH.categorical)
    model = MO.fit_pipeline(train, index, MO.logistic_multinomial(max_iter=5), "standard")
    path = tempfile.mkdtemp(prefix="model-", dir=spark.conf.get("spark.checkpoint.dir")) + "/m"
    model_save(model, path)
    try:
        model_save(model, path)
        raised = False
    except Exception:
        raised = True
    assert raised
    loaded = model_load(path)
    a = [r.probability.toArray().tolist() for r in model.transform(train).select("probability").collect()]
    b = [r.probability.toArray().tolist() for r in loaded.transform(train).select("probability").collect()]
    assert a == b


def topic_rows(spark, start, stop, dup=()):
    recs = []
    for i in list(range(start, stop)) + list(dup):
        value = {"Person ID": i, "Age": 30 + i % 20, "Sleep Duration": 6.5, "Quality of Sleep": 6,
                 "Physical Activity Level": 40.0, "Stress Level": 5, "BMI Category": "Normal", "Gender": "Male",
                 "Occupation": "Nurse", "Heart Rate": 70, "Daily Steps": 5000, "Sleep Disorder Index": i % 3}
        if i % 7 == 0:
            value["Heart Rate"] = None
        text = json.dumps(value) if i % 11 else "{broken"
        recs.append((None, text.encode(), "subject-intake", i % 2, i, dt.datetime(2026, 3, 2), 0))
    return spark.createDataFrame(
        recs, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )


def test_archive_stream_survives_restart_without_repeats(spark):
    root = tempfile.mkdtemp(prefix="arch-", dir=spark.conf.get("spark.checkpoint.dir"))
    landing, sink, ckpt = f"{root}/in", f"{root}/out/data", f"{root}/out/checkpoint"
    topic_rows(spark, 0, 40, dup=[3, 5]).repartition(3).write.mode("append").parquet(landing)
    run_available(archive.start_archive(topic_stream(spark, landing, max_files_per_trigger=1), sink, ckpt))
    # Stop, more records arrive (one repeats an archived record), restart.
    topic_rows(spark, 40, 70, dup=[39]).repartition(2).write.mode("append").parquet(landing)
    run_available(archive.start_archive(topic_stream(spark, landing, max_files_per_trigger=1), sink, ckpt))
    out = archive.read_archive(spark, sink)
    keys = [(r.partition, r.offset) for r in out.collect()]
    assert len(keys) == len(set(keys)) == 70
    batch = decode_distinct(topic_rows(spark, 0, 70))
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_stateless_archive_for_sources_that_never_repeat(spark):
    root = tempfile.mkdtemp(prefix="arch-", dir=spark.conf.get("spark.checkpoint.dir"))
    landing, sink, ckpt = f"{root}/in", f"{root}/out/data", f"{root}/out/checkpoint"
    topic_rows(spark, 0, 30).repartition(2).write.mode("append").parquet(landing)
    stream = topic_stream(spark, landing)
    assert "WithState" in decoded_stream(stream)._jdf.queryExecution().analyzed().toString()
    assert "WithState" not in decoded_stream(stream, deduplicate=False)._jdf.queryExecution().analyzed().toString()
    run_available(archive.start_archive(stream, sink, ckpt, deduplicate=False))
    topic_rows(spark, 30, 50).repartition(2).write.mode("append").parquet(landing)
    run_available(archive.start_archive(topic_stream(spark, landing), sink, ckpt, deduplicate=False))
    out = archive.read_archive(spark, sink).collect()
    assert len(out) == len({(r.partition, r.offset) for r in out}) == 50
    assert not any(p.name.startswith("state") for p in pathlib.Path(ckpt).iterdir())


def test_scoring_stream_equals_batch(spark):
    train = spark.createDataFrame(
        [(i, 25 + i % 30, 5.0 + (i % 4), 4 + i % 5, 30 + i % 50, 3 + i % 5, 60 + i % 20, 3000 + 37 * i, ["Male", "Female"][i % 2],
          "Nurse", "Normal", i % 3) for i in range(150)],
        "person_id long, age int, sleep_duration double, quality_of_sleep int, physical_activity_level int, stress_level int, "
        "heart_rate int, daily_steps int, gender string, occupation string, bmi_category string, label int",
    )
    index = FE.category_frequency_index(train, HEALTH.categorical)
    model = MO.fit_pipeline(train, index, MO.logistic_multinomial(max_iter=10), "standard")
    root = tempfile.mkdtemp(prefix="score-", dir=spark.conf.get("spark.checkpoint.dir"))
    landing, sink, ckpt = f"{root}/in", f"{root}/predictions", f"{root}/checkpoint"
    topic_rows(spark, 0, 30).write.mode("append").parquet(landing)
    run_available(scoring.start_scoring(topic_stream(spark, landing), model, sink, ckpt))
    topic_rows(spark, 30, 60, dup=[2]).write.mode("append").parquet(landing)
    run_available(scoring.start_scoring(topic_stream(spark, landing), model, sink, ckpt))
    got = scoring.read_predictions(spark, sink)
    rejects = scoring.read_rejects(spark, sink)
    keys = [(r.partition, r.offset) for r in got.collect()]
    assert len(keys) == len(set(keys))
    decoded = decode_distinct(topic_rows(spark, 0, 60))
    want = scoring.score_decoded(decoded, model, F.lit("t")).drop("stamp")
    assert sorted(map(tuple, got.drop("stamp").collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert got.count() + rejects.count() == 60
    names = {(r.predicted_disorder_index, r.predicted_disorder_name) for r in got.collect()}
    assert names <= {(0, "No Disorder"), (1, "Sleep Apnea"), (2, "Insomnia")}


def test_upsert_stream_keeps_latest_per_person(spark):
    header = "Person ID,Sleep Disorder Index,Original Disorder Name,Predicted Disorder Index,Predicted Disorder Name,timestamp"
    files = spark.createDataFrame(
        [("f1", dt.datetime(2026, 3, 1), header), ("f2", dt.datetime(2026, 3, 2), header), ("f3", dt.datetime(2026, 3, 3), "x")],
        "file_path string, modified_at timestamp, header string",
    )

    def rows(data):
        return spark.createDataFrame([(f, n, p, None, None, "0", name, "s") for f, n, p, name in data], PREDICTION_ROWS_SCHEMA)

    root = tempfile.mkdtemp(prefix="ups-", dir=spark.conf.get("spark.checkpoint.dir"))
    landing, table, ckpt = f"{root}/in", f"{root}/t/table", f"{root}/t/checkpoint"
    # The newer file arrives first; the older one later must not replace it.
    rows([("f2", 1, "7", "new"), ("f2", 2, "8", "b8"), ("f3", 1, "7", "unusable")]).write.mode("append").parquet(landing)
    run_available(upsert.start_upsert(folder_stream(spark, landing, PREDICTION_ROWS_SCHEMA), lambda: files, table, ckpt))
    rows([("f1", 5, "7", "old"), ("f1", 6, "9.5", "b9"), ("f1", 7, "x", "bad")]).write.mode("append").parquet(landing)
    run_available(upsert.start_upsert(folder_stream(spark, landing, PREDICTION_ROWS_SCHEMA), lambda: files, table, ckpt))
    got = {r.person_id: (r.file_path, r.predicted_disorder_name) for r in upsert.read_latest(spark, table).collect()}
    assert got == {7: ("f2", "new"), 8: ("f2", "b8"), 9: ("f1", "b9")}


def test_prediction_folder_reader(spark):
    import os
    import time

    from somnia.operators import results as R
    from somnia.sources.predictions import read_prediction_folder

    root = tempfile.mkdtemp(prefix="pred-", dir=spark.conf.get("spark.checkpoint.dir"))
    os.makedirs(f"{root}/p/sub")
    header = "Person ID,Sleep Disorder Index,Original Disorder Name,Predicted Disorder Index,Predicted Disorder Name,timestamp"
    files = {
        "p/a.csv": header + "\r\n7,0,No Disorder,1,Sleep Apnea,t1\r\n8,1,Sleep Apnea,1,\"Sleep Apnea\",t1\r\n",
        "p/sub/b.csv": header + "\n7.9,2,Insomnia,2,Insomnia,t2\n",
        "p/legacy.csv": "Person ID,Prediction,timestamp\n7,2,t0\n",
        "p/header_only.csv": header + "\n",
        "p/empty.csv": "",
        "p/notes.txt": "ignored",
    }
    for i, (name, text) in enumerate(files.items()):
        with open(f"{root}/{name}", "w", newline="") as fh:
            fh.write(text)
        stamp = time.time() - 100 + i
        os.utime(f"{root}/{name}", (stamp, stamp))
    f, r = read_prediction_folder(spark, f"{root}/p", root=root)
    headers = {x.file_path: x.header for x in f.collect()}
    # An empty file has no header and no rows; it may be listed with an empty header or not at all.
    assert set(headers) - {"p/empty.csv"} == {"p/a.csv", "p/sub/b.csv", "p/legacy.csv", "p/header_only.csv"}
    assert headers.get("p/empty.csv", "") == ""
    rows = {(x.file_path, x.line_no): x for x in r.collect()}
    assert rows[("p/a.csv", 2)].predicted_disorder_name == "Sleep Apnea"
    assert rows[("p/legacy.csv", 1)].predicted_disorder_name is None and rows[("p/legacy.csv", 1)].person_id == "7"
    usable = R.usable_rows(f, r).withColumn("id", R.coerce_id(F.col("person_id")))
    latest = {x.id: (x.file_path, x.line_no) for x in R.latest_per_key(usable, "id", ["modified_at", "file_path", "line_no"], []).collect()}
    assert latest == {7: ("p/sub/b.csv", 1), 8: ("p/a.csv", 2)}


HEADER = "Person ID,Sleep Disorder Index,Original Disorder Name,Predicted Disorder Index,Predicted Disorder Name,timestamp"
FILES = "file_path string, modified_at timestamp, header string"


def prediction_rows(spark, data):
    return spark.createDataFrame([(f, n, p, None, None, "0", name, "s") for f, n, p, name in data], PREDICTION_ROWS_SCHEMA)


def test_upsert_runs_replay_and_merge(spark):
    files = spark.createDataFrame([("f1", dt.datetime(2026, 3, 1), HEADER), ("f2", dt.datetime(2026, 3, 2), HEADER)], FILES)
    table = tempfile.mkdtemp(prefix="ups-", dir=spark.conf.get("spark.checkpoint.dir")) + "/t"

    def merge(batch, data):
        upsert.merge_batch(spark, table, prediction_rows(spark, data), files, batch, most_runs=2)

    def latest():
        return {r.person_id: r.predicted_disorder_name for r in upsert.read_latest(spark, table).collect()}

    merge(0, [("f1", i, str(i), f"a{i}") for i in range(1, 200)])
    merge(1, [("f2", 1, "5", "new5")])
    merge(1, [("f2", 1, "5", "new5")])  # replayed after a failure
    assert upsert.committed_runs(spark, table) == (1, ["runs/b=0", "runs/b=1"])
    assert len(latest()) == 199 and latest()[5] == "new5" and latest()[6] == "a6"
    merge(2, [("f2", 2, "x", "junk"), ("f2", 3, "7", "new7")])
    assert upsert.committed_runs(spark, table) == (2, ["merged/b=2"])
    assert len(latest()) == 199 and latest()[7] == "new7"


def test_board_counts_people_and_predictions_per_class(spark):
    files = spark.createDataFrame([(f"f{d}", dt.datetime(2026, 3, d), HEADER) for d in (1, 2, 3)], FILES)
    table = tempfile.mkdtemp(prefix="board-", dir=spark.conf.get("spark.checkpoint.dir")) + "/t"
    batches = [
        [("f2", 1, "1", "B"), ("f2", 2, "2", "B"), ("f2", 3, "junk", "B")],
        [("f1", 1, "1", "A"), ("f1", 2, "3", "A"), ("f9", 1, "3", "B")],  # older rows arrive late, one of an unlisted file
        [("f3", 1, "3", ""), ("f3", 2, "2", None)],
    ]
    for batch, data in enumerate(batches):
        for _ in range(2):  # every batch is replayed once
            upsert.merge_batch(spark, table, prediction_rows(spark, data), files, batch, most_runs=2)
    board = {r.predicted_disorder_name: (r.persons, r.predictions) for r in upsert.read_board(spark, table).collect()}
    assert board == {"A": (0, 2), "B": (1, 2), None: (2, 2)}


def test_running_upsert_sees_files_listed_later(spark):
    root = tempfile.mkdtemp(prefix="ups-", dir=spark.conf.get("spark.checkpoint.dir"))
    landing, table = f"{root}/in", f"{root}/t"

    def list_file(name, day):
        spark.createDataFrame([(name, dt.datetime(2026, 3, day), HEADER)], FILES).write.mode("append").parquet(f"{root}/files")

    def arrive(query, data):
        prediction_rows(spark, data).write.mode("append").parquet(landing)
        query.processAllAvailable()

    list_file("f1", 1)
    prediction_rows(spark, [("f1", 1, "7", "old")]).write.parquet(landing)
    stream = folder_stream(spark, landing, PREDICTION_ROWS_SCHEMA)
    query = upsert.start_upsert(stream, lambda: spark.read.parquet(f"{root}/files"), table, f"{root}/c", available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        arrive(query, [("f2", 1, "7", "new"), ("f2", 2, "8", "b8")])  # before its file is listed
        before = {r.person_id: r.predicted_disorder_name for r in upsert.read_latest(spark, table).collect()}
        list_file("f2", 2)
        arrive(query, [("f1", 9, "9", "b9")])
    finally:
        query.stop()
    after = {r.person_id: r.predicted_disorder_name for r in upsert.read_latest(spark, table).collect()}
    assert before == {7: "old"} and after == {7: "new", 8: "b8", 9: "b9"}


def test_prediction_folder_with_wide_files_and_odd_paths(spark):
    import os

    from somnia.sources.predictions import read_prediction_folder

    root = tempfile.mkdtemp(prefix="pred wide+", dir=spark.conf.get("spark.checkpoint.dir"))
    os.makedirs(f"{root}/p")
    extra = [f"x{i}" for i in range(40)]
    with open(f"{root}/p/wide.csv", "w") as fh:
        fh.write(",".join([*extra, "Predicted Disorder Name", "Person ID"]) + "\n")
        fh.writelines(",".join([*extra, "Insomnia", str(i)]) + "\n" for i in range(20_000))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")  # the file is read in several parts
    try:
        files, rows = read_prediction_folder(spark, f"{root}/p", root=root)
        got = rows.select("file_path", "line_no", "person_id", "predicted_disorder_name").collect()
        assert files.count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert {(r.file_path, r.line_no, r.person_id, r.predicted_disorder_name) for r in got} == {
        ("p/wide.csv", i + 1, str(i), "Insomnia") for i in range(20_000)
    }


def test_stages_saved_apart_load_as_one_pipeline(spark):
    train = spark.createDataFrame([("Male", "Nurse", "Normal", 1.0), ("Female", "Doctor", "Obese", 2.0)] * 5,
                                  "gender string, occupation string, bmi_category string, age double")
    index = FE.category_frequency_index(train, HEALTH.categorical)
    indexers = FE.category_indexer(index).stages
    root = tempfile.mkdtemp(prefix="stages-", dir=spark.conf.get("spark.checkpoint.dir"))
    paths = []
    for i, stage in enumerate(indexers):
        stage.write().save(f"{root}/s{i}")
        paths.append(f"{root}/s{i}")
    from somnia.sources.models import model_load_stages

    loaded = model_load_stages(spark, *paths)
    a = FE.category_indexer(index).transform(train).collect()
    b = loaded.transform(train).collect()
    assert a == b


def test_running_stream_takes_up_a_published_model(spark):
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import SQLTransformer

    from somnia.sources.models import ModelStore
    from somnia.streaming import scoring

    def constant(code):
        """A made-up model that answers the same class for every record."""
        return PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, CAST({code} AS double) AS prediction FROM __THIS__")])

    root = tempfile.mkdtemp(prefix="store-", dir=spark.conf.get("spark.checkpoint.dir"))
    store = ModelStore(spark, f"{root}/store")
    with pytest.raises(LookupError):
        store.current()
    assert store.publish(constant(1)) == 1
    record = (
        '{"Person ID": 1, "Age": 30, "Sleep Duration": 7.0, "Quality of Sleep": 6, "Physical Activity Level": 40,'
        ' "Stress Level": 4, "Heart Rate": 70, "Daily Steps": 5000}'
    )

    def arrive(offset):
        row = [(b"1", record.encode(), "t", 0, offset, dt.datetime(2026, 3, 2), 0)]
        spark.createDataFrame(row, TOPIC_SCHEMA).write.mode("append").parquet(f"{root}/in")

    arrive(0)
    query = scoring.start_scoring(topic_stream(spark, f"{root}/in"), store, f"{root}/out", f"{root}/c", available_now=False, interval="0 seconds")
    try:
        query.processAllAvailable()
        ModelStore(spark, f"{root}/store/").publish(constant(2))  # by another job
        arrive(1)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    got = scoring.read_versioned_predictions(spark, f"{root}/out").collect()
    assert {(r.offset, r.model_version, r.predicted_disorder_index) for r in got} == {(0, 1, 1), (1, 2, 2)}


def test_prediction_cells_may_hold_line_breaks(spark):
    import os

    from somnia.sources.predictions import read_prediction_folder

    root = tempfile.mkdtemp(prefix="pred-", dir=spark.conf.get("spark.checkpoint.dir"))
    with open(os.path.join(root, "a.csv"), "w", newline="") as fh:
        fh.write('timestamp,Person ID,Predicted Disorder Name\nt0,1,"two\nlines, ""quoted"""\n"",2, x \n')
    rows = read_prediction_folder(spark, root)[1].select("line_no", "person_id", "predicted_disorder_name", "stamp").collect()
    assert sorted(map(tuple, rows)) == [(1, "1", 'two\nlines, "quoted"', "t0"), (2, "2", " x ", None)]


def test_offsets_are_taken_once_and_kept_as_ranges(spark):
    import numpy as np

    from somnia.streaming.offsets import BLOCK, first_arrivals, merged_ranges

    starts, stops = merged_ranges(np.array([0, 10]), np.array([5, 12]), np.array([7, 5, 13, 12]))
    assert (starts.tolist(), stops.tolist()) == ([0, 7, 10], [6, 8, 14])
    root = tempfile.mkdtemp(prefix="offsets-", dir=spark.conf.get("spark.checkpoint.dir"))
    edge = [BLOCK - 1, BLOCK, BLOCK + 1]
    arrivals = [[*range(50), 3, 3, 60], [*range(40, 60), *edge], [0, 60, 61, *edge]]  # copies within and across batches
    for offsets in arrivals:
        rows = [(p, o, None if o % 7 == 0 else f"{p}/{o}".encode()) for p in (0, 1) for o in offsets]
        spark.createDataFrame(rows, "partition int, offset long, value binary").coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = first_arrivals(folder_stream(spark, f"{root}/in", spark.read.parquet(f"{root}/in").schema))
        run_available(stream.writeStream.option("checkpointLocation", f"{root}/c").trigger(availableNow=True).start(f"{root}/out"))
    got = sorted((r.partition, r.offset, r.value) for r in spark.read.parquet(f"{root}/out").collect())
    assert [g[:2] for g in got] == [(p, o) for p in (0, 1) for o in [*range(62), *edge]]
    assert all(value == (None if o % 7 == 0 else f"{p}/{o}".encode()) for p, o, value in got)


def test_forms_wait_for_the_earliest_prediction_in_time(spark):
    from somnia.streaming import answers

    def at(second):
        return dt.datetime(2026, 3, 2, 12) + dt.timedelta(seconds=second)

    root = tempfile.mkdtemp(prefix="answers-", dir=spark.conf.get("spark.checkpoint.dir"))
    asked = [(1, 7, at(0)), (2, 7, at(9)), (3, 8, at(0)), (None, answers.NOBODY, at(9000))]
    given = [(7, at(10), 21), (7, at(10), 20), (7, at(12), 5), (8, at(11), 22), (answers.NOBODY, at(9000), None)]
    spark.createDataFrame(asked, "submission_id long, person_id long, submitted_at timestamp").write.parquet(f"{root}/asked")
    spark.createDataFrame(given, "person_id long, predicted_at timestamp, answer_id long").write.parquet(f"{root}/given")
    streams = [folder_stream(spark, f"{root}/{name}", spark.read.parquet(f"{root}/{name}").schema) for name in ("asked", "given")]
    run_available(answers.start_awaiting(*streams, f"{root}/out", f"{root}/c"))
    got = {r.submission_id: (r.predicted_at, r.answer_id) for r in answers.read_answers(spark, f"{root}/out").collect()}
    assert got == {1: (at(10), 20), 2: (at(10), 20), 3: (None, None)}
