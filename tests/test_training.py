"""Distributed training: gradients, Adam steps and averaging against a single-process version."""

import numpy as np
import pytest


def _rows(n, seed=0):
    rng = np.random.default_rng(seed)
    return [(int(i), rng.integers(0, 256, 784).tolist(), int(rng.integers(0, 10))) for i in range(n)]


def _features(rows):
    x = np.asarray([r[1] for r in rows], dtype=np.float64)
    return ((x / 255.0 - 0.1307) / 0.3081).astype(np.float32).astype(np.float64), np.asarray([r[2] for r in rows])


def test_compare_shard_counts_trains_every_count_on_the_same_rows(spark):
    from inkwell.plans import training as P
    from tests.conftest import data_dir

    folder = data_dir("odd")
    got = P.compare_shard_counts(spark, folder).collect()
    n_valid = P.valid_rows(spark, folder).count()
    assert sorted(r["n_shards"] for r in got) == sorted(P.SHARD_COUNTS)
    for r in got:
        assert r["rounds"] == P.FIT_ROUNDS
        assert r["n_samples"] == n_valid
        assert 0.0 <= r["accuracy"] <= 1.0
