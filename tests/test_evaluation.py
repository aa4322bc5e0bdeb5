"""Scoring and metrics against a plain NumPy forward pass; approximate queries against exact counts."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from inkwell.plans import evaluation, profiling
from tests.conftest import data_dir

SCALE = "sf0.01"


def _table(name):
    return pq.read_table(f"{data_dir(SCALE)}/{name}.parquet").to_pylist()


def _final_models():
    """Each run's final model from the stored shard weights, computed row by row."""
    weights = _table("shard_weights")
    unique = {}
    for r in weights:
        unique[(r["run_id"], r["round"], r["shard"], r["name"], r["block"])] = r
    last = {}
    for (run, rnd, *_rest) in unique:
        last[run] = max(last.get(run, 0), rnd)
    models = {}
    for run, rnd in last.items():
        blocks = {}
        shards = {k[2] for k in unique if k[0] == run and k[1] == rnd}
        for (r_run, r_rnd, shard, name, block), row in unique.items():
            if r_run != run or r_rnd != rnd:
                continue
            acc = blocks.setdefault((name, block), [np.zeros(len(row["values"])), tuple(row["shape"])])
            acc[0] = acc[0] + np.asarray(row["values"], dtype=np.float64)
        tensors = {}
        for name in {n for n, _ in blocks}:
            parts = sorted((b, v) for (n, b), v in blocks.items() if n == name)
            flat = np.concatenate([v[0] for _, v in parts]) / len(shards)
            tensors[name] = flat.astype(np.float32).astype(np.float64).reshape(parts[0][1][1])
        models[run] = tensors
    return models


def _forward(t, x):
    """Layers written out directly: 3 x 3 correlation with zero padding, ReLU, 2 x 2 max-pool."""
    a = x.reshape(-1, 1, 28, 28)
    i = 1
    while f"conv{i}.weight" in t:
        w, b = t[f"conv{i}.weight"], t[f"conv{i}.bias"]
        n, c, h, wd = a.shape
        padded = np.pad(a, ((0, 0), (0, 0), (1, 1), (1, 1)))
        out = np.zeros((n, w.shape[0], h, wd)) + b[None, :, None, None]
        for di in range(3):
            for dj in range(3):
                out += np.einsum("nchw,oc->nohw", padded[:, :, di : di + h, dj : dj + wd], w[:, :, di, dj])
        out = np.maximum(out, 0)
        a = out[:, :, : h // 2 * 2, : wd // 2 * 2].reshape(n, w.shape[0], h // 2, 2, wd // 2, 2).max(axis=(3, 5))
        i += 1
    a = a.reshape(a.shape[0], -1)
    j = 1
    while f"fc{j}.weight" in t:
        a = a @ t[f"fc{j}.weight"].T + t[f"fc{j}.bias"]
        if f"fc{j + 1}.weight" in t:
            a = np.maximum(a, 0)
        j += 1
    return a


@pytest.fixture(scope="module")
def expected():
    holdout = _table("holdout_images")
    x = np.asarray([r["pixels"] for r in holdout], dtype=np.float64)
    x = ((x / 255.0 - 0.1307) / 0.3081).astype(np.float32).astype(np.float64)
    labels = np.asarray([r["label"] for r in holdout])
    ids = [r["sample_id"] for r in holdout]
    return {run: (ids, labels, _forward(t, x)) for run, t in _final_models().items()}


def test_logits_match_a_plain_forward_pass(spark, expected):
    got = {(r["run_id"], r["sample_id"]): r for r in evaluation.score_images(spark, data_dir(SCALE)).collect()}
    assert len(got) == sum(len(v[0]) for v in expected.values())
    for run, (ids, labels, z) in expected.items():
        for sid, row in zip(ids, z):
            r = got[(run, sid)]
            if np.isnan(row).any():
                assert r["prediction"] is None
                continue
            np.testing.assert_allclose(r["logits"], row, rtol=1e-4, atol=1e-4)
            top = np.sort(row)[-2:]
            if top[1] - top[0] > 1e-3:
                assert r["prediction"] == int(np.argmax(row))


def test_loss_and_accuracy(spark, expected):
    acc = {r["run_id"]: r for r in evaluation.accuracy(spark, data_dir(SCALE)).collect()}
    ce = {r["run_id"]: r for r in evaluation.mean_cross_entropy(spark, data_dir(SCALE)).collect()}
    for run, (_, labels, z) in expected.items():
        if np.isnan(z).any() or np.isinf(z).any():
            assert ce[run]["loss"] is None
        else:
            m = z.max(axis=1, keepdims=True)
            loss = (m[:, 0] + np.log(np.exp(z - m).sum(axis=1)) - z[np.arange(len(labels)), labels]).mean()
            assert ce[run]["loss"] == pytest.approx(loss, rel=1e-4)
        correct = int(((z.argmax(axis=1) == labels) & ~np.isnan(z).any(axis=1)).sum())
        assert acc[run]["n_rows"] == len(labels)
        assert abs(acc[run]["n_correct"] - correct) <= 1


def test_metric_laws(spark):
    folder = data_dir(SCALE)
    acc = {r["run_id"]: r for r in evaluation.accuracy(spark, folder).collect()}
    cells = evaluation.confusion_matrix(spark, folder).collect()
    per_class = evaluation.per_class_accuracy(spark, folder).collect()
    wrong = evaluation.misclassified_samples(spark, folder).collect()
    saved = {r["run_id"]: r for r in evaluation.evaluate_saved_model(spark, folder).collect()}
    for run, a in acc.items():
        assert sum(c["n"] for c in cells if c["run_id"] == run) == a["n_rows"]
        assert sum(c["n"] for c in cells if c["run_id"] == run and c["label"] == c["prediction"]) == a["n_correct"]
        assert sum(p["n_correct"] for p in per_class if p["run_id"] == run) == a["n_correct"]
        assert sum(1 for w in wrong if w["run_id"] == run) == a["n_rows"] - a["n_correct"]
        assert saved[run]["accuracy"] == pytest.approx(a["accuracy"])


def test_sampled_estimate_within_its_error(spark):
    folder = data_dir("sf0.1")
    exact = {r["run_id"]: r["accuracy"] for r in evaluation.accuracy(spark, folder).collect()}
    n = pq.read_metadata(f"{folder}/holdout_images.parquet").num_rows
    for r in evaluation.sampled_accuracy_estimate(spark, folder).collect():
        assert abs(r["n_sampled"] - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
        assert abs(r["accuracy_estimate"] - exact[r["run_id"]]) <= 3 * math.sqrt(0.25 / r["n_sampled"])


def _valid_distinct(folder):
    rows = pq.read_table(f"{folder}/image_samples.parquet").to_pylist()
    out = {}
    for r in rows:
        px, lab = r["pixels"], r["label"]
        ok = (
            px is not None and lab is not None and 0 <= lab <= 9 and r["height"] == 28 and r["width"] == 28
            and len(px) == 784 and all(p is not None and 0 <= p <= 255 for p in px)
        )
        if ok:
            out[r["sample_id"]] = r
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_distinct_pictures(spark, scale):
    folder = data_dir(scale)
    rows = pq.read_table(f"{folder}/image_samples.parquet").to_pylist()
    valid = _valid_distinct(folder)
    exact, n_rows = {}, {}
    for r in rows:
        if r["sample_id"] in valid and r["pixels"] is not None and r["label"] is not None and 0 <= r["label"] <= 9:
            if r["height"] == 28 and r["width"] == 28 and len(r["pixels"]) == 784:
                exact.setdefault(r["source_id"], set()).add(tuple(r["pixels"]))
                n_rows[r["source_id"]] = n_rows.get(r["source_id"], 0) + 1
    got = {r["source_id"]: r for r in profiling.approx_distinct_images(spark, folder).collect()}
    assert set(got) == set(exact)
    for src, pics in exact.items():
        d = len(pics)
        assert got[src]["n_rows"] == n_rows[src]
        assert got[src]["approx_distinct"] <= n_rows[src]
        assert abs(got[src]["approx_distinct"] - d) <= (5 if d < 100 else 0.05 * d)


def test_approximate_ink_quantiles(spark):
    folder = data_dir("sf0.1")
    by_label = {}
    for r in _valid_distinct(folder).values():
        by_label.setdefault(r["label"], []).append(sum(r["pixels"]))
    for r in profiling.approx_ink_quantiles(spark, folder).collect():
        inks = sorted(by_label[r["label"]])
        n = len(inks)
        assert r["n_samples"] == n and r["p10"] <= r["p50"] <= r["p90"]
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(inks) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_metrics_of_no_rows(spark):
    from inkwell.operators.scoring import run_metrics

    empty = spark.createDataFrame([], "run_id bigint, round int, sample_id bigint, label int, logits array<float>")
    assert run_metrics(empty, ["run_id"]).count() == 0
    one = spark.createDataFrame([(1, 0, 1, 2, [1.0, 2.0, 3.0]), (1, 0, 2, 1, [1.0, 3.0, 3.0])], empty.schema)
    m = run_metrics(one, ["run_id"]).collect()[0]
    assert m["n_rows"] == 2 and m["n_correct"] == 2
    assert m["loss"] == pytest.approx((0.407606 + (math.log(math.exp(1) + 2 * math.exp(3)) - 3)) / 2, abs=1e-6)
