"""Batch inference and evaluation metrics.

Models are small and bounded by their spec (421,642 values for the default one), so
each is broadcast to the executors; images never leave them. Every Arrow batch of
images is scored by every model in the broadcast, and only metric rows come back.
When the models together exceed ``MAX_BROADCAST_VALUES``, they are split into groups
that fit and each group scans the images once. Only one group at a time is on the driver.
Images are small on disk and costly to score, so they are dealt over as many tasks as the
scores need, however few files hold them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions.network import ModelSpec, logits, row_losses
from inkwell.functions.pixels import PIXEL_MEAN, PIXEL_STD, cross_entropy, predicted_class
from inkwell.operators import weights as W
from inkwell.session import ship_package

# Upper bound on model values held in one broadcast (256 MB as float32).
MAX_BROADCAST_VALUES = 64 * 1024 * 1024

# Images times models that one task scores: some seconds for the default model.
SCORES_PER_TASK = 10_000
# Beyond so many models a task gets more scores, not fewer images: a model is fast on many images at once.
MODELS_PER_DEAL = 40

# Shard number of a model that is not one shard's own but the whole run's.
WHOLE_RUN = -1
MODEL_KEY = ["run_id", "round", "shard"]

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("logits", T.ArrayType(T.FloatType())),
    ]
)

_SUMS_SCHEMA = "run_id long, round int, shard int, n_rows long, n_correct long, n_known long, loss double"


@dataclass
class LoadedModel:
    run_id: int
    round: int
    spec: ModelSpec
    params: dict
    shard: int = WHOLE_RUN


def load_specs(specs: DataFrame) -> dict[int, ModelSpec]:
    """Model specs by id; the spec table holds one row per model shape."""
    return {int(r["spec_id"]): ModelSpec.from_row(r) for r in specs.collect()}


def checked_models(model_blocks: DataFrame, runs: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per (run_id, round) model: whether its tensors match the run's spec.

    ``model_blocks`` has ``run_id, round, name, block, values``. A model is usable
    when every tensor of the spec is present with exactly the spec's value count and
    no other tensor is.
    """
    got = model_blocks.groupBy("run_id", "round", "name").agg(
        F.sum(F.size("values")).cast("bigint").alias("got"),
        F.count(F.lit(1)).alias("n_blocks"),
        F.max("block").alias("max_block"),
        F.min("block").alias("min_block"),
    )
    want = W.run_spec_tensors(runs, specs).select("run_id", "spec_id", "name", F.col("n_values").alias("want"))
    n_want = want.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_want"), F.first("spec_id").alias("spec_id"))
    per = got.join(want.drop("spec_id"), ["run_id", "name"], "left").groupBy("run_id", "round").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.bool_and(
            F.col("want").isNotNull()
            & (F.col("got") == F.col("want"))
            & (F.col("min_block") == 0)
            & (F.col("max_block") + 1 == F.col("n_blocks"))
        ).alias("tensors_ok"),
        F.sum("got").alias("n_values"),
    )
    return per.join(n_want, "run_id", "left").select(
        "run_id",
        "round",
        "spec_id",
        "n_values",
        (F.coalesce("tensors_ok", F.lit(False)) & (F.col("n_names") == F.col("n_want"))).alias("ok"),
    ).fillna(False, subset=["ok"])


def gather_models(model_blocks: DataFrame, checks: DataFrame, specs: dict[int, ModelSpec]) -> Iterator[list[LoadedModel]]:
    """Usable models, brought to the driver in groups of about MAX_BROADCAST_VALUES values.

    Both tables hold ``run_id, round`` and, for models of single shards, ``shard``. The value
    counts come first, so a group's size is known before any of its weights are collected.
    """
    if "shard" not in model_blocks.columns:
        model_blocks, checks = (t.withColumn("shard", F.lit(WHOLE_RUN)) for t in (model_blocks, checks))
    groups: list[list] = []
    used = MAX_BROADCAST_VALUES
    for r in sorted(checks.filter("ok").select(*MODEL_KEY, "spec_id", "n_values").collect()):
        if used + r.n_values > MAX_BROADCAST_VALUES:
            groups.append([])
            used = 0
        groups[-1].append(r)
        used += r.n_values

    spark = model_blocks.sparkSession
    for group in groups:
        keys = spark.createDataFrame([r[:3] for r in group], "run_id bigint, round int, shard int")
        tensors = W.tensors_from_blocks(model_blocks.join(keys, MODEL_KEY, "left_semi"), MODEL_KEY)
        by_model: dict[tuple, dict] = {}
        for batch in tensors.select(*MODEL_KEY, "name", "values").toArrow().to_batches():
            for i, (*key, name) in enumerate(zip(*(batch.column(c).to_pylist() for c in (*MODEL_KEY, "name")))):
                values = batch.column("values")[i].values.to_numpy(zero_copy_only=False)
                by_model.setdefault(tuple(key), {})[name] = values.astype(np.float32)
        loaded = []
        for r in group:
            spec, flat = specs[r.spec_id], by_model.pop((r.run_id, r.round, r.shard))
            params = {name: flat[name].reshape(shape) for name, shape in spec.tensors()}
            loaded.append(LoadedModel(r.run_id, r.round, spec, params, r.shard))
        yield loaded


def _image_matrix(batch, spec: ModelSpec) -> tuple[np.ndarray, np.ndarray]:
    px = batch.column(batch.schema.get_field_index("pixels"))
    size = spec.input_height * spec.input_width
    lengths = px.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    keep = lengths == size
    values = px.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if keep.all():
        x = values.reshape(-1, size)
    else:
        offsets = px.offsets.to_numpy()[:-1][keep]
        x = values[offsets[:, None] + np.arange(size)[None, :]] if keep.any() else np.zeros((0, size))
    x = ((x / 255.0 - PIXEL_MEAN) / PIXEL_STD).astype(np.float32)
    return x, keep


def score_batches(iterator, models: list[LoadedModel]):
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in iterator:
        if batch.num_rows == 0:
            continue
        ids = batch.column(batch.schema.get_field_index("sample_id")).to_numpy(zero_copy_only=False)
        labels = batch.column(batch.schema.get_field_index("label"))
        prepared = {}
        for m in models:
            size = m.spec.input_height * m.spec.input_width
            if size not in prepared:
                prepared[size] = _image_matrix(batch, m.spec)
            x, keep = prepared[size]
            z = logits(m.params, m.spec, x).astype(np.float32)
            n = z.shape[0]
            lab = pc.filter(labels, pa.array(keep)) if not keep.all() else labels
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, m.run_id, dtype=np.int64)),
                    pa.array(np.full(n, m.round, dtype=np.int32)),
                    pa.array(np.full(n, m.shard, dtype=np.int32)),
                    pa.array(ids[keep].astype(np.int64)),
                    lab.cast(pa.int32()),
                    pa.FixedSizeListArray.from_arrays(pa.array(z.ravel()), z.shape[1]).cast(
                        pa.list_(pa.float32())
                    ),
                ],
                schema=pa.schema(
                    [
                        ("run_id", pa.int64()),
                        ("round", pa.int32()),
                        ("shard", pa.int32()),
                        ("sample_id", pa.int64()),
                        ("label", pa.int32()),
                        ("logits", pa.list_(pa.float32())),
                    ]
                ),
            )


def _measure_images(iterator, models: list[LoadedModel]):
    """Per model the images scored, correct predictions, images with finite logits and their summed cross-entropy."""
    import pyarrow as pa

    sums = np.zeros((len(models), 4))
    for batch in iterator:
        if batch.num_rows == 0:
            continue
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        prepared = {}
        for i, m in enumerate(models):
            size = m.spec.input_height * m.spec.input_width
            if size not in prepared:
                prepared[size] = _image_matrix(batch, m.spec)
            x, keep = prepared[size]
            z, own = logits(m.params, m.spec, x).astype(np.float32), labels[keep]
            correct = (z.argmax(axis=1) == own) & ~np.isnan(z).any(axis=1)
            known = np.isfinite(z).all(axis=1) & (own >= 0) & (own < m.spec.classes)
            loss = row_losses(z[known].astype(np.float64), own[known].astype(np.int64)).sum()
            sums[i] += len(z), correct.sum(), known.sum(), loss
    seen = np.flatnonzero(sums[:, 0])
    keys = ([models[i].run_id for i in seen], [models[i].round for i in seen], [models[i].shard for i in seen])
    counts = sums[seen].T
    yield pa.RecordBatch.from_arrays(
        [*(pa.array(k, t) for k, t in zip(keys, (pa.int64(), pa.int32(), pa.int32()))), *(pa.array(c.astype(np.int64)) for c in counts[:3]), pa.array(counts[3])],
        names=[*MODEL_KEY, "n_rows", "n_correct", "n_known", "loss"],
    )


def dealt(images: DataFrame, n_models: int = 1) -> DataFrame:
    """Images over as many tasks as it takes to score them, however few partitions hold them."""
    n_tasks = -(-images.count() * min(n_models, MODELS_PER_DEAL) // SCORES_PER_TASK)
    return images.repartition(n_tasks) if n_tasks > 1 else images


def _on_images(images: DataFrame, groups: Iterable[list[LoadedModel]], work: Callable, schema) -> DataFrame:
    """What ``work`` makes of the images and each group of models, with the images dealt over as many tasks as the scores need."""
    spark = images.sparkSession
    ship_package(spark)
    inputs = images.select("sample_id", "pixels", F.col("label").cast("int").alias("label"))
    parts = []
    for group in groups:
        if not parts:  # later groups hold about as many values, and share this shuffle
            inputs = dealt(inputs, len(group))
        bc = spark.sparkContext.broadcast(group)
        parts.append(inputs.mapInArrow(lambda it, bc=bc: work(it, bc.value), schema))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def score_with(images: DataFrame, groups: Iterable[list[LoadedModel]]) -> DataFrame:
    """Logits of every image under every model: ``run_id, round, shard, sample_id, label, logits``.

    ``images`` needs ``sample_id, pixels, label``; images whose pixel count does not
    fit a model's input are not scored by it.
    """
    return _on_images(images, groups, score_batches, SCORED_SCHEMA)


def model_metrics(images: DataFrame, groups: Iterable[list[LoadedModel]], keys: Iterable[str] = ("run_id",)) -> DataFrame:
    """The ``run_metrics`` of every image under every model, added up where the images are scored.

    So one row per task and model leaves Python instead of one per score.
    """
    sums = _on_images(images, groups, _measure_images, _SUMS_SCHEMA).groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("n_rows", "n_correct", "n_known", "loss"))
    )
    return sums.select(
        *keys, "n_rows", "n_correct",
        F.when(F.col("n_known") == F.col("n_rows"), F.col("loss") / F.col("n_rows")).alias("loss"),
        (F.col("n_correct") / F.col("n_rows")).alias("accuracy"),
    )


def _append_logits(iterator, model: LoadedModel):
    import pyarrow as pa

    for batch in iterator:
        n = batch.num_rows
        z = np.full((n, model.spec.classes), np.nan, dtype=np.float32)
        valid = np.zeros(n, dtype=bool)
        if n:
            x, keep = _image_matrix(batch, model.spec)
            if keep.any():
                z[keep] = logits(model.params, model.spec, x).astype(np.float32)
            valid = keep
        c = model.spec.classes
        offsets = pa.array(np.arange(0, (n + 1) * c, c, dtype=np.int32))
        arr = pa.ListArray.from_arrays(offsets, pa.array(z.ravel()), mask=pa.array(~valid))
        yield pa.RecordBatch.from_arrays(list(batch.columns) + [arr], names=list(batch.schema.names) + ["logits"])


def append_logits(images: DataFrame, model: LoadedModel) -> DataFrame:
    """Every row of ``images`` with a ``logits`` column from one broadcast model.

    All input columns are kept, repeats included; rows whose pixel count does not fit
    the model get null logits.
    """
    spark = images.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(model)
    schema = T.StructType(list(images.schema.fields) + [T.StructField("logits", T.ArrayType(T.FloatType()))])

    def run(it, bc=bc):
        return _append_logits(it, bc.value)

    return images.mapInArrow(run, schema)


def _append_own_logits(iterator, models: dict[int, LoadedModel]):
    import pyarrow as pa

    for batch in iterator:
        runs = batch.column("run_id").to_numpy(zero_copy_only=False)
        for run in np.unique(runs):
            yield from _append_logits([batch.filter(pa.array(runs == run))], models[int(run)])


def score_as_of(samples: DataFrame, weights: DataFrame, runs: DataFrame, specs: DataFrame) -> DataFrame:
    """Every row of ``samples`` scored by the newest finished model that existed at its ``received_at``.

    A finished run's final model exists from the moment its last round was written whole; of models that
    appear at the same time the largest ``run_id`` counts. Adds ``run_id`` and ``logits``, null where
    no model existed yet.
    """
    last = W.final_round_weights(weights)
    finished = runs.where("status = 'finished'").select("run_id", "spec_id")
    whole = W.model_completeness(last, runs, specs).groupBy("run_id").agg(F.bool_and("complete").alias("ok")).where("ok").select("run_id")
    since = last.groupBy("run_id").agg(F.max("written_at").alias("since")).join(whole, "run_id").join(finished.select("run_id"), "run_id")
    # One row per finished run reaches the driver, as when their models are loaded.
    known = F.lit(None).cast("array<struct<since:timestamp,run_id:bigint>>")
    if found := since.select(F.unix_micros("since"), "run_id").collect():
        known = F.array(*(F.struct(F.timestamp_micros(F.lit(at)).alias("since"), F.lit(run).cast("long").alias("run_id")) for at, run in found))
    newest = F.array_max(F.filter(known, lambda m: m["since"] <= F.col("received_at")))["run_id"]
    chosen = samples.withColumn("run_id", newest)
    blocks = final_model_blocks(weights.join(since, "run_id", "left_semi")).persist()
    scored = [chosen.where("run_id is null").withColumn("logits", F.lit(None).cast("array<float>"))]
    ship_package(samples.sparkSession)
    try:
        for group in gather_models(blocks, checked_models(blocks, runs, specs), load_specs(specs)):
            models = samples.sparkSession.sparkContext.broadcast({m.run_id: m for m in group})
            mine = chosen.where(F.col("run_id").isin([m.run_id for m in group]))
            scored.append(mine.mapInArrow(lambda it, models=models: _append_own_logits(it, models.value), scored[0].schema))
    finally:
        blocks.unpersist()
    return reduce(DataFrame.unionByName, scored)


def final_model_blocks(weights: DataFrame) -> DataFrame:
    return W.final_models(weights).select("run_id", "round", "name", "block", "values")


def score_final_models(images: DataFrame, weights: DataFrame, runs: DataFrame, specs: DataFrame, score: Callable = score_with) -> DataFrame:
    """Every image scored by every run's final model; ``score`` takes the images and the groups of models."""
    blocks = final_model_blocks(weights).persist()
    try:
        return score(images, gather_models(blocks, checked_models(blocks, runs, specs), load_specs(specs)))
    finally:
        blocks.unpersist()


def averaging_gain(images: DataFrame, weights: DataFrame, runs: DataFrame, specs: DataFrame) -> DataFrame:
    """Accuracy of each round's averaged model beside that of the shard models it was made from.

    The accuracies are null for rounds without a known run or with an incomplete model.
    """
    trained = W.dedupe_weights(weights.filter("round >= 1"))
    models = W.model_completeness(trained, runs, specs)
    rounds = models.groupBy("run_id", "round").agg(
        F.count(F.lit(1)).cast("int").alias("n_shards"), F.bool_and("complete").alias("ok"), F.max("n_values").alias("n_values")
    )
    shards = models.select(MODEL_KEY).unionByName(rounds.select("run_id", "round", F.lit(WHOLE_RUN).alias("shard")))
    checks = shards.join(rounds, ["run_id", "round"]).join(runs.select("run_id", "spec_id"), "run_id")
    columns = [*MODEL_KEY, "name", "block", "values"]
    averaged = W.average_models(trained).withColumn("shard", F.lit(WHOLE_RUN))
    blocks = trained.select(columns).unionByName(averaged.select(columns)).persist()
    try:
        metrics = model_metrics(images, gather_models(blocks, checks, load_specs(specs)), MODEL_KEY)
    finally:
        blocks.unpersist()
    # Without images every model that could be scored has accuracy 0.
    measured = checks.filter("ok").select(MODEL_KEY).join(metrics, MODEL_KEY, "left").fillna(0.0, ["accuracy"])
    own = F.when(F.col("shard") != WHOLE_RUN, F.col("accuracy"))
    gain = measured.groupBy("run_id", "round").agg(
        F.max(F.when(F.col("shard") == WHOLE_RUN, F.col("accuracy"))).alias("averaged_accuracy"),
        F.avg(own).alias("mean_shard_accuracy"),
        F.max(own).alias("best_shard_accuracy"),
        F.min(own).alias("worst_shard_accuracy"),
    )
    return rounds.select("run_id", "round", "n_shards").join(gain, ["run_id", "round"], "left")


def with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prediction", predicted_class("logits"))


def run_metrics(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows scored, loss and accuracy per model key.

    The loss is null when any logit of the model is not finite; a null prediction
    counts as wrong.
    """
    s = with_prediction(scored).withColumn("ce", cross_entropy("logits", "label"))
    correct = F.coalesce((F.col("prediction") == F.col("label")).cast("long"), F.lit(0))
    return s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(correct).alias("n_correct"),
        F.when(F.count("ce") == F.count(F.lit(1)), F.avg("ce")).alias("loss"),
    ).withColumn(
        "accuracy",
        F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows")).otherwise(F.lit(0.0)).cast("double"),
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    return with_prediction(scored).groupBy("run_id", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def per_class_accuracy(scored: DataFrame) -> DataFrame:
    correct = F.coalesce((F.col("prediction") == F.col("label")).cast("long"), F.lit(0))
    return (
        with_prediction(scored)
        .groupBy("run_id", "label")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(correct).alias("n_correct"))
        .withColumn("recall", (F.col("n_correct") / F.col("n_rows")).cast("double"))
    )


def misclassified(scored: DataFrame) -> DataFrame:
    p = with_prediction(scored)
    return p.filter(F.col("prediction").isNull() | (F.col("prediction") != F.col("label"))).select(
        "run_id", "sample_id", "label", "prediction"
    )


def scored_runs(spark: SparkSession, weights: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs that have stored weights and a spec."""
    return weights.select("run_id").distinct().join(runs.select("run_id"), "run_id")
