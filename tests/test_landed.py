"""Chunk files that land while a model is in training."""

import os
import tempfile

import numpy as np
from inkwell.plans.training import fit_landed, load_trained_model
from inkwell.sources import chunks as C
from inkwell.sources.npz import encode_chunk
from inkwell.tables import load


def _land(folder, number, n, broken=False):
    images = np.random.default_rng(number).integers(0, 256, (n, 28, 28), dtype=np.uint8)
    data = encode_chunk(images, np.arange(n) % 10)
    with open(os.path.join(folder, f"chunk_{number:04d}_1.npz"), "wb") as f:
        f.write(data[:50] if broken else data)


def test_files_that_land_between_rounds_join_the_training_set(spark):
    folder, target = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="landed-")
    listed, rounds = C.folder_source(spark, folder), []

    def files(only=None):
        if only is None:
            rounds.append(0)
            if len(rounds) in (2, 4):
                _land(folder, len(rounds), 30 * len(rounds))
        return listed(only)

    specs = load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "model_specs")
    history = fit_landed(spark, files, specs, target).orderBy("round").collect()
    assert [(r["round"], r.n_samples) for r in history] == [(2, 60), (3, 60), (4, 180), (5, 180)]
    # Every round is measured on its own rows, by the model as it was after the round.
    assert all(r.loss is not None and 0 < r.loss < 3 for r in history)
    assert load_trained_model(spark, f"{target}/model").spec.classes == 10
