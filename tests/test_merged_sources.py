"""Damaged Parquet files, pictures from several sources and answers as of a sample's arrival, against plain Python."""

import datetime as dt
import hashlib
import os
import tempfile

import numpy as np
import pytest

from inkwell.operators import scoring as S
from inkwell.operators import weights as W
from inkwell.operators.pictures import merge_pictures
from inkwell.sources.parquet import daily_file_report, parquet_files, read_sound_files
from inkwell.tables import load


def test_damaged_files_are_reported_and_all_others_read(spark):
    folder, target = tempfile.mkdtemp(prefix="table[x]-"), tempfile.mkdtemp(prefix="report-")
    days = "date_add(date'2024-05-01', cast(id % 4 as int)) as day"
    spark.range(400).selectExpr("id", "sha2(string(id), 256) as text", days).repartition(2).write.mode("append").partitionBy("day").parquet(folder)
    paths = {d: sorted(os.path.join(folder, f"day=2024-05-0{d}", n) for n in os.listdir(f"{folder}/day=2024-05-0{d}") if n.endswith(".parquet")) for d in (1, 2, 3, 4)}
    for path in [*paths[1], paths[2][0]]:
        os.truncate(path, os.path.getsize(path) // 2)
    with open(paths[3][0], "r+b") as f:  # made-up damage in the middle of the data
        f.seek(60)
        f.write(b"\xff" * 400)
    shallow, deep = ({os.path.normpath(r.path.removeprefix("file:")) for r in parquet_files(spark, folder, d).where("fault is not null").collect()} for d in (False, True))
    assert shallow == {*paths[1], paths[2][0]} and deep == shallow | {paths[3][0]}
    files = parquet_files(spark, folder, deep=True)
    kept = read_sound_files(spark, folder, files)
    assert kept.where("day = '2024-05-04'").count() == 100 and kept.where("day = '2024-05-01'").count() == 0
    with pytest.raises(Exception):  # damage that the shallow check misses is not passed over
        read_sound_files(spark, folder, parquet_files(spark, folder)).collect()
    os.truncate(paths[3][0], 100)
    report = {r.day.day: (r.n_files, r.n_damaged, r.n_rows) for r in daily_file_report(spark, folder, f"{target}/files").collect()}
    assert {d: x[:2] for d, x in report.items()} == {d: (len(paths[d]), {1: len(paths[1]), 2: 1, 3: 1, 4: 0}[d]) for d in paths}
    assert report[1][2] == 0 and report[4][2] == 100 and 0 < report[2][2] < 100


def test_every_picture_comes_once_with_an_undisputed_label(spark):
    rng = np.random.default_rng(1)
    pictures = rng.integers(0, 256, (6, 784)).tolist()
    rows = {"a": [(0, 3), (0, 3), (1, 4), (2, 5)], "b": [(0, 3), (1, 5), (3, 7)], "c": []}
    sources = {n: spark.createDataFrame([(pictures[i], y) for i, y in r], "pixels array<int>, label int") for n, r in rows.items()}
    held_out = spark.createDataFrame([(pictures[3],), (pictures[5],), (pictures[1],)], "pixels array<smallint>")
    found = {r.picture_id: r for r in merge_pictures(sources, held_out).collect()}
    digest = [hashlib.sha256(bytes(p)).hexdigest() for p in pictures]
    assert {digest.index(k): (r.label, r.labels, r.n_a, r.n_b, r.n_c, r.status) for k, r in found.items()} == {
        0: (3, [3], 2, 1, 0, "usable"), 1: (None, [4, 5], 1, 1, 0, "disputed"), 2: (5, [5], 1, 0, 0, "usable"), 3: (7, [7], 0, 1, 0, "held_out")
    }
    assert all(r.pixels == pictures[digest.index(k)] for k, r in found.items())


def test_samples_get_the_newest_model_of_their_time(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    weights, runs, specs = (load(spark, folder, t) for t in ("shard_weights", "training_runs", "model_specs"))
    complete = {}
    for r in W.model_completeness(weights, runs, specs).collect():
        complete.setdefault((r.run_id, r.round), []).append(r.complete)
    since = {}
    for run, last in weights.groupBy("run_id").agg({"round": "max"}).collect():
        if all(complete[run, last]) and runs.where(f"run_id = {run} and status = 'finished'").count():
            since[run] = weights.where(f"run_id = {run} and round = {last}").agg({"written_at": "max"}).first()[0]
    first = min(since.values())
    times = [first - dt.timedelta(seconds=1), first, *(t + dt.timedelta(seconds=s) for t in since.values() for s in (0, 1))]
    images = load(spark, folder, "holdout_images").limit(len(times)).collect()
    samples = spark.createDataFrame([(r.sample_id, t, r.pixels, r.label) for r, t in zip(images, times)], "sample_id long, received_at timestamp, pixels array<smallint>, label int")
    found = {r.sample_id: r for r in S.score_as_of(samples, weights, runs, specs).collect()}
    scored = {(r.run_id, r.sample_id): r.logits for r in S.score_final_models(samples, weights, runs, specs).collect()}
    assert len(found) == len(times) and len(since) > 1
    for image, at in zip(images, times):
        run = max(((t, k) for k, t in since.items() if t <= at), default=(None, None))[1]
        row = found[image.sample_id]
        assert row.run_id == run
        assert row.logits is None if run is None else np.allclose(row.logits, scored[run, image.sample_id], atol=1e-4)
    nothing = S.score_as_of(samples, weights, runs.limit(0), specs).collect()
    assert len(nothing) == len(times) and all(r.run_id is None for r in nothing)
