"""Jobs whose results follow from other tables or jobs: saved models, stream landings, best rounds."""

import tempfile
from collections import defaultdict

import numpy as np
from inkwell.operators import scoring
from inkwell.operators.scoring import append_logits, load_specs, with_prediction
from inkwell.plans import evaluation, landing, profiling, training
from inkwell.tables import load
from tests.conftest import data_dir, duck, normalized_rows


def test_train_save_load_score(spark):
    folder, target = data_dir("sf0.001"), tempfile.mkdtemp(prefix="model-")
    rows = training.train_save_load_score(spark, folder, target).collect()
    images = load(spark, folder, "holdout_images")
    assert sorted((r["sample_id"], r["label"]) for r in rows) == sorted(map(tuple, images.select("sample_id", "label").collect()))
    assert all(r["max_difference"] <= 1e-4 and r["prediction"] == int(np.argmax(r["logits"])) for r in rows)
    again = with_prediction(append_logits(images, training.load_trained_model(spark, target)))
    assert {r["sample_id"]: r["prediction"] for r in rows} == {r["sample_id"]: r["prediction"] for r in again.collect()}


def test_unlabelled_images_get_the_best_models_class(spark):
    folder = data_dir("sf0.01")
    rows = evaluation.classify_unlabelled(spark, folder).collect()
    want = duck(folder).sql(
        """SELECT DISTINCT sample_id, received_at FROM image_samples
        WHERE (label IS NULL OR label NOT BETWEEN 0 AND 9) AND height = 28 AND width = 28 AND len(pixels) = 784
          AND list_bool_and(list_transform(pixels, lambda p: coalesce(p BETWEEN 0 AND 255, false)))"""
    )
    assert rows and normalized_rows((r["sample_id"], r["received_at"]) for r in rows) == normalized_rows(want.fetchall())
    metrics = [m for m in evaluation.evaluate_saved_model(spark, folder).collect() if m["loss"] is not None]
    assert {r["run_id"] for r in rows} == {max(metrics, key=lambda m: (m["accuracy"], m["run_id"]))["run_id"]}
    assert all(r["prediction"] == int(np.argmax(r["logits"])) for r in rows)


def test_saved_final_models_sum_to_the_mean_of_their_last_round(spark):
    folder = data_dir("sf0.001")
    shards = defaultdict(dict)
    for run, rnd, shard, name, block, values in duck(folder).sql(
        "SELECT run_id, round, shard, name, block, values FROM shard_weights"
    ).fetchall():
        shards[run, rnd][shard, name, block] = np.asarray(values, float)
    last = {run: max(r for k, r in shards if k == run) for run, _ in shards}
    want = defaultdict(float)
    for run, rnd in last.items():
        blocks = shards[run, rnd]
        for (_, name, _), values in blocks.items():
            want[run, name] += values.sum() / len({s for s, _, _ in blocks})
    got = {(r["run_id"], r["name"]): r["value_sum"] for r in evaluation.save_model(spark, folder).collect()}
    assert got.keys() <= want.keys() and got
    assert all(np.isclose(v, want[k], atol=1e-3, equal_nan=True) for k, v in got.items())


def test_best_round_follows_from_the_history(spark):
    folder = data_dir("sf0.001")
    rounds = defaultdict(dict)
    for r in evaluation.replay_run_history(spark, folder).collect():
        if r["round"] >= 1:
            rounds[r["run_id"]][r["round"]] = r["accuracy"]
    for r in evaluation.select_best_round(spark, folder).collect():
        history = rounds.pop(r["run_id"])
        assert r["best_accuracy"] == max(history.values()) == history[r["best_round"]]
        assert r["best_round"] == min(k for k, a in history.items() if a == r["best_accuracy"])
        assert (r["last_round"], r["last_accuracy"]) == max(history.items())
    assert not rounds


def test_landed_image_sets_hold_every_image_once(spark):
    folder = data_dir("sf0.001")
    images = landing.read_idx_images(spark, folder).collect()
    chunks = sorted(landing.idx_to_landing_batch(spark, folder).collect())
    taken = sorted(images, key=lambda r: (r["set"], r["record"]))[:20_000]
    parts = [taken[i : i + 1000] for i in range(0, len(taken), 1000)]
    assert [(c["chunk_no"], c["n_rows"], c["is_final"]) for c in chunks] == [(i, len(p), len(p) < 1000) for i, p in enumerate(parts)]
    assert [c["label_sum"] for c in chunks] == [sum(r["label"] for r in p) for p in parts]
    assert [c["pixel_sum"] for c in chunks] == [sum(sum(r["pixels"]) for r in p) for p in parts]


def test_models_in_several_groups_score_alike(spark, monkeypatch):
    folder = data_dir("sf0.001")
    whole = normalized_rows(evaluation.accuracy(spark, folder).collect())
    monkeypatch.setattr(scoring, "MAX_BROADCAST_VALUES", 1)
    assert normalized_rows(evaluation.accuracy(spark, folder).collect()) == whole


def test_ingest_and_train_lands_every_image_and_saves_the_model(spark):
    folder, target = data_dir("sf0.01"), tempfile.mkdtemp(prefix="ingest-")
    rows = training.ingest_and_train(spark, folder, target).orderBy("round").collect()
    images = landing.read_idx_images(spark, folder).where("height = 28 and width = 28")
    n, usable = images.count(), images.where("label between 0 and 9").count()
    assert [(r["round"], r["n_files"], r["n_samples"], r["n_shards"]) for r in rows] == [(i, -(-n // 1000), usable, 12) for i in range(1, 6)]
    assert rows[-1]["loss"] < rows[0]["loss"]
    assert training.load_trained_model(spark, f"{target}/model").spec.spec_name == "default"


def test_daily_backtest_counts_new_unseen_and_known_rows(spark):
    folder = data_dir("odd")
    rows = training.backtest_daily_training(spark, folder, tempfile.mkdtemp(prefix="daily-")).orderBy("day").collect()
    first, new, unseen = {}, defaultdict(int), defaultdict(int)
    valid = profiling.drop_invalid_samples(spark, folder).select("sample_id").distinct()
    arrivals = duck(folder).sql(
        """SELECT sample_id, CAST(received_at AS DATE) FROM image_samples
        WHERE label BETWEEN 0 AND 9 AND height = 28 AND width = 28 AND len(pixels) = 784
          AND list_bool_and(list_transform(pixels, lambda p: coalesce(p BETWEEN 0 AND 255, false)))"""
    ).fetchall()
    assert {i for i, _ in arrivals} == {r["sample_id"] for r in valid.collect()}
    for i, day in sorted(arrivals, key=lambda a: a[1]):
        new[day] += 1
        unseen[day] += first.setdefault(i, day) == day
    assert {r["day"]: (r["n_new"], r["n_scored"]) for r in rows} == {d: (new[d], unseen[d]) for d in new}
    assert [r["n_train"] for r in rows] == list(np.cumsum([r["n_new"] for r in rows]))
    assert all((r["accuracy"] is None) == (r["n_scored"] == 0) for r in rows)


def test_tuning_keeps_the_most_accurate_candidate(spark):
    folder, target = data_dir("sf0.001"), tempfile.mkdtemp(prefix="tuned-")
    rows = training.tune_training(spark, folder, target).collect()
    assert {(r["learning_rate"], r["local_steps"]) for r in rows} == set(training.CANDIDATES)
    assert {r["n_train"] + r["n_validation"] for r in rows} == {training.valid_rows(spark, folder).count()}
    (chosen,) = (r for r in rows if r["chosen"])
    assert chosen["accuracy"] == max(r["accuracy"] for r in rows)
    assert training.load_trained_model(spark, target).spec.spec_name == "default"


def test_training_ends_three_rounds_after_the_best(spark):
    folder, target = data_dir("sf0.001"), tempfile.mkdtemp(prefix="stable-")
    rows = training.train_until_stable(spark, folder, target).orderBy("round").collect()
    assert [r["round"] for r in rows] == list(range(1, len(rows) + 1))
    assert {r["n_train"] + r["n_validation"] for r in rows} == {training.valid_rows(spark, folder).count()}
    accuracies = [r["accuracy"] for r in rows]
    (best,) = (r for r in rows if r["best"])
    assert best["round"] == accuracies.index(max(accuracies)) + 1 == len(rows) - 3
    images = with_prediction(append_logits(load(spark, folder, "holdout_images"), training.load_trained_model(spark, target)))
    assert np.isclose(best["holdout_accuracy"], images.selectExpr("avg(int(prediction = label))").first()[0], atol=0.01)
    assert all(r["holdout_accuracy"] is None for r in rows if not r["best"])


def test_no_rows_leave_nothing_to_train_until_stable(spark, monkeypatch):
    none = training.valid_rows(spark, data_dir("sf0.001")).limit(0)
    monkeypatch.setattr(training, "valid_rows", lambda *_: none)
    assert training.train_until_stable(spark, data_dir("sf0.001"), tempfile.mkdtemp(prefix="stable-")).count() == 0


def test_fit_reaches_thirty_percent_on_five_thousand_rows(spark):
    history = training.fit(spark, data_dir("sf0.1")).orderBy("round").collect()
    assert history[0]["n_samples"] >= 5000 and history[-1]["accuracy"] >= 0.30


def test_training_from_landing_reaches_thirty_percent_on_five_thousand_rows(spark):
    history = training.train_from_landing(spark, data_dir("sf0.1")).orderBy("round").collect()
    assert history[0]["n_samples"] >= 5000 and history[-1]["accuracy"] >= 0.30
