"""Training jobs: local phases, averaging rounds, full fits, resumed runs and landing-fed training."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.network import ModelSpec, init_params, zero_params
from inkwell.operators import samples as S
from inkwell.operators import training as TR
from inkwell.operators import weights as W
from inkwell.operators.landed import LandedRows
from inkwell.operators.scoring import LoadedModel, append_logits, load_specs, model_metrics, with_prediction
from inkwell.plans.landing import land_images
from inkwell.session import job_folder
from inkwell.sources import chunks as C
from inkwell.sources.fs import batch_ids, exists
from inkwell.sources.idx import read_idx_images
from inkwell.tables import load

LEARNING_RATE = 0.0005
FIT_SHARDS = 4
FIT_ROUNDS = 5
LANDING_SHARDS = 12
CHECK_SHARDS = 4
DENSE_ROUNDS = 3
SEED = 7
SHARD_COUNTS = (1, 2, 4, 8, 12)
CANDIDATES = ((0.0005, 1), (0.0005, 3), (0.001, 1), (0.001, 3))  # learning rate and local steps

STABLE_RATE, STABLE_DECAY, STABLE_STEPS = 0.001, 0.75, 3  # first round's learning rate, its factor per round, local steps
PATIENCE = 3  # rounds

HISTORY_SCHEMA = "round int, n_samples bigint, n_shards int, loss double, accuracy double"


def spec_named(specs: DataFrame, name: str) -> ModelSpec:
    rows = specs.filter(F.col("spec_name") == name).collect()
    if not rows:
        raise ValueError(f"no model spec named {name!r}")
    return ModelSpec.from_row(rows[0])


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid arriving samples, repeats kept: the rows of the prepared training table."""
    return S.drop_invalid_samples(load(spark, folder, "image_samples")).select("sample_id", "pixels", "label")


def _by_value(blocks: DataFrame, key: str) -> DataFrame:
    """Blocks of models as one row per value: ``key, name, idx, value``."""
    each = blocks.select(key, "name", "block", F.posexplode("values").alias("_at", "value"))
    return each.select(key, "name", (F.col("block") * TR.GRAD_BLOCK + F.col("_at")).cast("int").alias("idx"), "value")


def save_trained_model(spark: SparkSession, params: dict, spec: ModelSpec, specs: DataFrame, target: str) -> None:
    """Write a model's weights table and spec as the newest version under ``target``.

    Earlier versions stay. The spec is written last, so a version that has one is whole.
    """
    at = f"{target}/version={max(batch_ids(spark, target, 'version='), default=0) + 1}"
    TR.model_blocks(spark, params, spec).write.parquet(f"{at}/weights")
    specs.filter(F.col("spec_id") == spec.spec_id).limit(1).write.parquet(f"{at}/spec")


def load_trained_model(spark: SparkSession, target: str) -> LoadedModel:
    """The newest whole model saved under ``target``, ready for scoring."""
    for version in reversed(batch_ids(spark, target, "version=")):
        at = f"{target}/version={version}"
        if exists(spark, f"{at}/spec/_SUCCESS"):
            spec = ModelSpec.from_row(spark.read.parquet(f"{at}/spec").first())
            params = TR.params_from_blocks(spark.read.parquet(f"{at}/weights").collect(), spec)
            return LoadedModel(0, 0, spec, {n: v.astype(np.float32) for n, v in params.items()})
    raise FileNotFoundError(f"no saved model under {target}")


def _history_frame(spark: SparkSession, history) -> DataFrame:
    return spark.createDataFrame(
        [(h.round, h.n_samples, h.n_shards, h.loss, h.accuracy) for h in history], HISTORY_SCHEMA
    )


def train_shards(spark: SparkSession, folder: str) -> DataFrame:
    """One local phase of a dense model from zero weights on shards ``sample_id mod 4``."""
    spec = spec_named(load(spark, folder, "model_specs"), "dense")
    rows = TR.shard_rows(valid_rows(spark, folder), CHECK_SHARDS)
    target = job_folder(spark, "local-phase")
    try:
        TR.train_round(
            rows, spec, zero_params(spec), CHECK_SHARDS, 1, LEARNING_RATE, np.float64,
            on_shards=lambda models: models.write.parquet(target),
        )
    finally:
        rows.unpersist()
    return _by_value(spark.read.parquet(target), "shard")


def train_dense_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Three averaging rounds of a dense model from zero weights; global weights after each."""
    spec = spec_named(load(spark, folder, "model_specs"), "dense")
    rows = TR.shard_rows(valid_rows(spark, folder), CHECK_SHARDS)
    models = []

    def keep(res, w):
        models.append(TR.model_blocks(spark, w, spec, "double").withColumn("round", F.lit(res.round)))

    try:
        TR.fit(rows, spec, CHECK_SHARDS, DENSE_ROUNDS, 1, LEARNING_RATE, start=zero_params(spec), dtype=np.float64, on_round=keep)
    finally:
        rows.unpersist()
    if not models:
        return spark.createDataFrame([], "round int, name string, idx int, value double")
    return _by_value(reduce(DataFrame.unionByName, models), "round")


def _fit_default(spark: SparkSession, folder: str, target: str, holdout: DataFrame | None = None):
    """Train the default classifier and save it under ``target``; returns its spec, weights and history."""
    specs = load(spark, folder, "model_specs")
    spec = spec_named(specs, "default")
    rows = TR.shard_rows(valid_rows(spark, folder), FIT_SHARDS)
    try:
        w, history = TR.fit(rows, spec, FIT_SHARDS, FIT_ROUNDS, 1, LEARNING_RATE, SEED, eval_images=holdout)
    finally:
        rows.unpersist()
    save_trained_model(spark, w, spec, specs, target)
    return spec, w, history


def fit(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Train the default classifier for five rounds on four shards; report holdout loss and accuracy.

    The last round's model is saved under ``target``, from where ``load_trained_model`` reads it.
    """
    target = target or job_folder(spark, "fit-model")
    return _history_frame(spark, _fit_default(spark, folder, target, load(spark, folder, "holdout_images"))[2])


def train_save_load_score(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Train and save the default classifier, load it from its path and classify the evaluation images.

    ``max_difference`` compares the logits with those of the model as it was before saving.
    """
    target = target or job_folder(spark, "trained-model")
    spec, w, _ = _fit_default(spark, folder, target)
    trained = LoadedModel(0, 0, spec, {n: v.astype(np.float32) for n, v in w.items()})
    images = load(spark, folder, "holdout_images").select("sample_id", F.col("label").cast("int").alias("label"), "pixels")
    before = append_logits(images, trained).withColumnRenamed("logits", "_before")
    both = append_logits(before, load_trained_model(spark, target))
    apart = F.array_max(F.zip_with("logits", "_before", lambda a, b: F.abs(a.cast("double") - b.cast("double"))))
    return with_prediction(both.withColumn("max_difference", apart)).select(
        "sample_id", "label", "logits", "prediction", "max_difference"
    )


def fit_landed(spark: SparkSession, files: C.FileSource, specs: DataFrame, target: str) -> DataFrame:
    """Train on chunk files for five rounds on twelve shards; files that landed meanwhile join before each round.

    Every round is measured on the rows it was trained on. A round without rows is left out.
    Rejected files are listed under ``target``, and the last model is saved there.
    """
    spec = spec_named(specs, "default")
    landed = LandedRows(spark, files, LANDING_SHARDS, target)
    try:
        w, history = TR.fit(
            lambda _: landed.take_in(), spec, LANDING_SHARDS, FIT_ROUNDS, 1, LEARNING_RATE, SEED, measure_on_rows=True
        )
    finally:
        landed.release()
    save_trained_model(spark, w, spec, specs, f"{target}/model")
    return _history_frame(spark, history)


def train_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the landing chunk files for five rounds; files that land meanwhile join before each round."""
    files = C.table_source(lambda: load(spark, folder, "chunk_files"))
    return fit_landed(spark, files, load(spark, folder, "model_specs"), job_folder(spark, "landing-training"))


def ingest_and_train(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land the IDX image sets as chunk files, train on what landed, report each round and save the model.

    Chunk files, rejected files and the model go to folders under ``target``, by default a new one.
    """
    target = target or job_folder(spark, "ingest-and-train")
    images = read_idx_images(load(spark, folder, "idx_files")).filter("height = 28 and width = 28")
    land_images(images, f"{target}/landed")
    files = C.landing_files(spark, f"{target}/landed")
    history = fit_landed(spark, C.folder_source(spark, f"{target}/landed"), load(spark, folder, "model_specs"), target)
    n_files = files.select("path").count()
    return history.select("round", F.lit(n_files).cast("bigint").alias("n_files"), "n_samples", "n_shards", "loss", "accuracy")


def backtest_daily_training(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Per arrival day, how well the model of the days before classifies images it has not seen.

    Each day's round then trains on all rows up to that day. Its first gradient pass runs
    the earlier model anyway, so the unseen rows are scored in the same pass. The last
    day's model is saved under ``target``.
    """
    specs = load(spark, folder, "model_specs")
    spec = spec_named(specs, "default")
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    valid = S.drop_invalid_samples(load(spark, folder, "image_samples")).select("sample_id", "pixels", "label", day.alias("day"))
    first = valid.groupBy("sample_id").agg(F.min("day").alias("_first"))
    marked = valid.join(first, "sample_id").withColumn("unseen", F.col("day") == F.col("_first")).drop("_first")
    rows = TR.shard_rows(marked, FIT_SHARDS, keep=("day", "unseen"))
    w = init_params(spec, SEED, np.float64)
    report, n_train = [], 0
    try:
        # One row per day.
        days = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n_new"), F.count_if("unseen").alias("n_scored")).orderBy("day").collect()
        for d in days:
            n_train += d.n_new
            known = rows.filter(F.col("day") <= F.lit(d.day)).select("shard", "pixels", "label")
            unseen = rows.filter((F.col("day") == F.lit(d.day)) & F.col("unseen"))
            both = known.unionByName(unseen.select(F.lit(TR.EVAL_SHARD).alias("shard"), "pixels", "label"))
            w, _, measured = TR.train_round(both, spec, w, FIT_SHARDS, 1, LEARNING_RATE)
            loss, accuracy = TR.mean_measures(measured)
            report.append((d.day, d.n_new, d.n_scored, n_train, loss, accuracy if d.n_scored else None))
    finally:
        rows.unpersist()
    save_trained_model(spark, w, spec, specs, target or job_folder(spark, "daily-model"))
    return spark.createDataFrame(report, "day date, n_new bigint, n_scored bigint, n_train bigint, loss double, accuracy double")


def _held_back_fifth(spark: SparkSession, folder: str) -> DataFrame:
    """Sharded training rows; ``validates`` marks a fifth by a hash of the id, so all copies of a sample are on one side."""
    validates = F.pmod(F.xxhash64("sample_id"), F.lit(5)) == 0
    return TR.shard_rows(valid_rows(spark, folder).withColumn("validates", validates), FIT_SHARDS, keep=("validates",))


def train_until_stable(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Train the default classifier until three rounds in a row bring no better accuracy on held-back samples.

    The learning rate falls from round to round, so that accuracy settles instead of
    swinging. The best round's model is saved under ``target`` and measured on the evaluation images.
    Without training or validation rows nothing is trained or saved.
    """
    specs = load(spark, folder, "model_specs")
    spec = spec_named(specs, "default")
    rows = _held_back_fifth(spark, folder)
    training, validation = rows.filter("not validates").drop("validates"), rows.filter("validates")
    w, report, best = init_params(spec, SEED, np.float64), [], 0  # the best round's number
    try:
        n_train, n_validation = training.count(), validation.count()
        while n_train and n_validation and len(report) < max(best, 1) + PATIENCE:
            w, _, _ = TR.train_round(training, spec, w, FIT_SHARDS, STABLE_STEPS, STABLE_RATE * STABLE_DECAY ** len(report))
            report.append((len(report) + 1, n_train, n_validation, *TR.mean_measures(TR.measure(validation, spec, w))))
            if not best or report[-1][-1] > report[best - 1][-1]:
                best, kept = len(report), w
    finally:
        rows.unpersist()
    accuracy = None
    if best:
        save_trained_model(spark, kept, spec, specs, target or job_folder(spark, "stable-model"))
        images = TR.evaluation_rows(load(spark, folder, "holdout_images"), spec)
        accuracy = TR.mean_measures(TR.measure(images, spec, kept))[1]
    return spark.createDataFrame(
        [(*r, r[0] == best, accuracy if r[0] == best else None) for r in report],
        "round int, n_train bigint, n_validation bigint, loss double, accuracy double, best boolean, holdout_accuracy double",
    )


def tune_training(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Compare learning rates and local steps by accuracy on held-back samples; save the best model under ``target``."""
    specs = load(spark, folder, "model_specs")
    spec = spec_named(specs, "default")
    rows = _held_back_fifth(spark, folder)
    training, validation = rows.filter("not validates").drop("validates"), rows.filter("validates")
    report, models = [], []
    try:
        n_train, n_validation = training.count(), validation.count()
        for lr, steps in CANDIDATES if n_train + n_validation else ():
            w, _ = TR.fit(training, spec, FIT_SHARDS, FIT_ROUNDS, steps, lr, SEED)
            models.append(w)
            report.append((lr, steps, n_train, n_validation, *TR.mean_measures(TR.measure(validation, spec, w))))
    finally:
        rows.unpersist()
    best = max(range(len(report)), key=lambda i: report[i][-1], default=None)
    if best is not None:
        save_trained_model(spark, models[best], spec, specs, target or job_folder(spark, "tuned-model"))
    return spark.createDataFrame(
        [(*r, i == best) for i, r in enumerate(report)],
        "learning_rate double, local_steps int, n_train bigint, n_validation bigint, loss double, accuracy double, chosen boolean",
    )


def compare_shard_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Train the dense model from the same seed with 1, 2, 4, 8 and 12 shards; compare holdout quality.

    The dense model learns within five rounds at the default learning rate, so the
    spread between shard counts shows how much sign-like averaged steps depend on K.
    """
    specs = load(spark, folder, "model_specs")
    spec = spec_named(specs, "dense")
    holdout = load(spark, folder, "holdout_images")
    # The rows are read, validated and persisted once; every round of every shard
    # count is then one shared gradient pass over them.
    base = TR.shard_rows(valid_rows(spark, folder), 1, keep=("sample_id",))
    try:
        n_rows = base.count()
        if n_rows == 0:
            return spark.createDataFrame([], "n_shards int, rounds int, n_samples bigint, loss double, accuracy double")
        final = TR.fit_shard_counts(base, spec, list(SHARD_COUNTS), FIT_ROUNDS, LEARNING_RATE, SEED)
    finally:
        base.unpersist()
    # All final models score the holdout images in one pass, keyed by shard count.
    models = [LoadedModel(k, FIT_ROUNDS, spec, {n: v.astype(np.float32) for n, v in w.items()}) for k, w in final.items()]
    metrics = {r["run_id"]: r for r in model_metrics(holdout, [models]).collect()}
    out = []
    for k in SHARD_COUNTS:
        m = metrics.get(k)
        out.append((k, FIT_ROUNDS, n_rows, m["loss"] if m else None, float(m["accuracy"]) if m else 0.0))
    return spark.createDataFrame(out, "n_shards int, rounds int, n_samples bigint, loss double, accuracy double")


def _continue_runs(
    rows: DataFrame, n_rows: int, spec: ModelSpec, steps: int, plan: list, starts: DataFrame, holdout: DataFrame, target: str
) -> list[tuple]:
    """Train stopped runs of one model shape side by side; appends their shard models to ``target`` and returns their history."""
    spark, history = rows.sparkSession, []
    images = holdout.where(F.col("label").between(0, spec.classes - 1))
    at_once = max(1, TR.PASS_VALUES // spec.n_parameters())
    for first in range(0, len(plan), at_once):
        runs = plan[first : first + at_once]
        blocks: dict[int, list] = {}
        for batch in starts.where(F.col("run_id").isin([p["run_id"] for p in runs])).select("run_id", "name", "block", "values").toArrow().to_batches():
            keys = zip(*(batch.column(c).to_pylist() for c in ("run_id", "name", "block")))
            for i, (run, name, block) in enumerate(keys):
                blocks.setdefault(run, []).append({"name": name, "block": block, "values": batch.column("values")[i].values.to_numpy()})
        current = {p["run_id"]: TR.params_from_blocks(blocks.pop(p["run_id"]), spec) for p in runs}
        ahead = 1
        while runs := [p for p in runs if p["restart"] + ahead <= p["rounds"]]:
            numbers = spark.createDataFrame([(i, p["run_id"], p["restart"] + ahead) for i, p in enumerate(runs)], "run int, run_id bigint, round int")

            def keep(models: DataFrame, numbers=numbers) -> None:
                models.join(F.broadcast(numbers), "run").select(
                    "run_id", "round", "shard", "name", "shape", "block",
                    F.col("values").cast("array<float>").alias("values"), F.current_timestamp().alias("written_at"),
                ).write.mode("append").parquet(target)

            trained, _ = TR.averaging_round(
                rows, spec, [current[p["run_id"]] for p in runs], [int(p["n_shards"]) for p in runs], steps,
                [float(p["learning_rate"]) for p in runs], on_shards=keep,
            )
            current = {p["run_id"]: w for p, w in zip(runs, trained)}
            loaded = [
                LoadedModel(run, 0, spec, {n: v.astype(np.float32) for n, v in w.items()}) for run, w in current.items()
            ]
            measured = {m["run_id"]: m for m in model_metrics(images, [loaded]).collect()}
            for p in runs:
                m = measured.get(p["run_id"])
                history.append((p["run_id"], p["restart"] + ahead, n_rows, p["n_shards"], m and m["loss"], m["accuracy"] if m else 0.0))
            ahead += 1
    return history


def resume_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Continue stopped runs from their last finite stored round to their planned round count."""
    runs = load(spark, folder, "training_runs")
    weights = load(spark, folder, "shard_weights")
    specs = load(spark, folder, "model_specs")
    spec_by_id = load_specs(specs)
    written = weights.groupBy("run_id").agg(F.max("round").alias("last_round"))
    stopped = runs.filter(F.col("status").isin("failed", "running")).join(written, "run_id").filter(
        F.col("last_round") < F.col("rounds")
    )
    models = W.round_models(weights.join(stopped.select("run_id"), "run_id", "left_semi"))
    finite = models.groupBy("run_id", "round").agg(F.bool_and(F.forall("values", lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))).alias("ok"))
    restart = finite.filter("ok").groupBy("run_id").agg(F.max("round").alias("restart"))
    plan = stopped.join(restart, "run_id").persist()
    starts = models.join(plan.select("run_id", F.col("restart").alias("round")), ["run_id", "round"], "left_semi").persist()
    holdout = load(spark, folder, "holdout_images")
    target = job_folder(spark, "resumed")
    history_rows = []
    try:
        # Runs that can share their passes, and a placement of the rows.
        alike: dict[tuple, list] = {}
        placements = TR.shared_placements({r["n_shards"] for r in plan.select("n_shards").distinct().collect()})
        for p in plan.orderBy("run_id").collect():
            alike.setdefault((placements[p["n_shards"]], int(p["spec_id"]), int(p["local_steps"])), []).append(p)
        for placement in sorted(set(placements.values())):
            rows = TR.shard_rows(valid_rows(spark, folder), placement)
            try:
                n_rows = rows.count()
                for (at, spec_id, steps), runs_alike in alike.items():
                    if at == placement and n_rows:
                        history_rows += _continue_runs(rows, n_rows, spec_by_id[spec_id], steps, runs_alike, starts, holdout, f"{target}/new_rounds")
            finally:
                rows.unpersist()
    finally:
        starts.unpersist()
        plan.unpersist()
    schema = "run_id bigint, round int, shard int, name string, shape array<int>, block int, values array<float>, written_at timestamp"
    new_weights = spark.read.parquet(f"{target}/new_rounds") if history_rows else spark.createDataFrame([], schema)
    resumed_rounds = new_weights.select("run_id", "round").distinct()
    kept = weights.join(resumed_rounds, ["run_id", "round"], "left_anti")
    kept.unionByName(new_weights).write.mode("overwrite").parquet(f"{target}/shard_weights")
    resumed_ids = [r[0] for r in history_rows]
    runs.withColumn(
        "status", F.when(F.col("run_id").isin(resumed_ids), F.lit("finished")).otherwise(F.col("status"))
    ).write.mode("overwrite").parquet(f"{target}/training_runs")
    return spark.createDataFrame(
        history_rows, "run_id bigint, round int, n_samples bigint, n_shards int, loss double, accuracy double"
    )


# SQL statement of one local phase from zero weights: the dense model's logits are all
# zero, so every class has probability 0.1, and the gradient of the mean loss is
# (0.1 * sum x - sum of x over the class's rows) / n for weights and 0.1 - n_c / n for
# biases. The step is Adam's first update with fresh state.
FIRST_DENSE_STEP_SQL = """
WITH v AS (
  SELECT sample_id, label, pixels FROM image_samples
  WHERE pixels IS NOT NULL AND label BETWEEN 0 AND 9 AND height = 28 AND width = 28 AND len(pixels) = 784
    AND coalesce(list_bool_and(list_transform(pixels, lambda p: coalesce(p >= 0 AND p <= 255, false))), true)
), r AS (
  SELECT ((sample_id % 4) + 4) % 4 AS shard, label,
    list_transform(pixels, lambda p: CAST(CAST((p / 255.0 - 0.1307) / 0.3081 AS FLOAT) AS DOUBLE)) AS x
  FROM v
), e AS (SELECT shard, label, unnest(x) AS xv, unnest(range(784)) AS i FROM r),
cnt AS (SELECT shard, count(*) AS n FROM r GROUP BY shard),
lab AS (SELECT shard, label, count(*) AS nl FROM r GROUP BY ALL),
sx AS (SELECT shard, i, sum(xv) AS s FROM e GROUP BY ALL),
sxc AS (SELECT shard, label, i, sum(xv) AS s FROM e GROUP BY ALL),
grid_w AS (SELECT s.range AS shard, c.range AS c, i.range AS i FROM range(4) s, range(10) c, range(784) i),
grid_b AS (SELECT s.range AS shard, c.range AS c FROM range(4) s, range(10) c),
g AS (
  SELECT gw.shard, 'fc1.weight' AS name, gw.c * 784 + gw.i AS idx,
    (0.1 * sx.s - coalesce(sxc.s, 0)) / cnt.n AS g, cnt.n AS n
  FROM grid_w gw LEFT JOIN cnt ON cnt.shard = gw.shard LEFT JOIN sx ON sx.shard = gw.shard AND sx.i = gw.i
  LEFT JOIN sxc ON sxc.shard = gw.shard AND sxc.label = gw.c AND sxc.i = gw.i
  UNION ALL
  SELECT gb.shard, 'fc1.bias', gb.c, (0.1 * cnt.n - coalesce(lab.nl, 0)) / cnt.n, cnt.n
  FROM grid_b gb LEFT JOIN cnt ON cnt.shard = gb.shard LEFT JOIN lab ON lab.shard = gb.shard AND lab.label = gb.c
)
SELECT CAST(shard AS INTEGER) AS shard, name, CAST(idx AS INTEGER) AS idx,
  CASE WHEN n IS NULL THEN 0.0
       ELSE 0.0 - 0.0005 * ((0.1 * g) / (1 - 0.9)) / (sqrt((0.001 * g * g) / (1 - 0.999)) + 1e-8) END AS value
FROM g
"""
