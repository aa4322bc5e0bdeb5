"""Jobs that score the evaluation images with stored models and report quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.operators import scoring as S
from inkwell.operators import weights as W
from inkwell.operators.samples import drop_invalid_samples
from inkwell.session import job_folder
from inkwell.tables import load

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20250  # fixed so that every run is measured on the same rows


def _inputs(spark: SparkSession, folder: str):
    return (
        load(spark, folder, "holdout_images"),
        load(spark, folder, "shard_weights"),
        load(spark, folder, "training_runs"),
        load(spark, folder, "model_specs"),
    )


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    images, weights, runs, specs = _inputs(spark, folder)
    return S.score_final_models(images, weights, runs, specs)


def _final_metrics(spark: SparkSession, folder: str) -> DataFrame:
    images, weights, runs, specs = _inputs(spark, folder)
    return S.score_final_models(images, weights, runs, specs, S.model_metrics)


def _with_all_runs(spark, folder, metrics: DataFrame) -> DataFrame:
    """Metrics for every run with stored weights, also when no image was scored."""
    _, weights, runs, _ = _inputs(spark, folder)
    return S.scored_runs(spark, weights, runs).join(metrics, "run_id", "left")


def score_images(spark: SparkSession, folder: str) -> DataFrame:
    """Every evaluation image under every run's final model: ten logits and the predicted class."""
    return S.with_prediction(_scored(spark, folder)).select("run_id", "sample_id", "logits", "prediction")


def predict_class(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class of every evaluation image under every run's final model."""
    return S.with_prediction(_scored(spark, folder)).select("run_id", "sample_id", "prediction")


def score_as_of_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid arrival classified by the newest finished model that existed when it arrived.

    Copies of an arrival are dropped once they are scored, when a row is ten numbers and no longer a picture.
    """
    _, weights, runs, specs = _inputs(spark, folder)
    samples = drop_invalid_samples(load(spark, folder, "image_samples")).select("sample_id", "received_at", "label", "pixels")
    scored = S.with_prediction(S.score_as_of(samples, weights, runs, specs).drop("pixels"))
    return scored.dropDuplicates(["sample_id", "received_at"]).select("sample_id", "received_at", "label", "run_id", "logits", "prediction")


def mean_cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean softmax cross-entropy of each run's final model on the evaluation images."""
    m = _final_metrics(spark, folder).select("run_id", "n_rows", "loss")
    return _with_all_runs(spark, folder, m).fillna(0, subset=["n_rows"])


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of evaluation images each run's final model classifies correctly."""
    m = _final_metrics(spark, folder).select("run_id", "n_rows", "n_correct", "accuracy")
    return _with_all_runs(spark, folder, m).fillna(0, subset=["n_rows", "n_correct"]).fillna(
        0.0, subset=["accuracy"]
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of label against predicted class for each run's final model."""
    return S.confusion_matrix(_scored(spark, folder))


def per_class_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Recall per true class for each run's final model."""
    return S.per_class_accuracy(_scored(spark, folder))


def misclassified_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation images each run's final model gets wrong."""
    return S.misclassified(_scored(spark, folder))


def sampled_accuracy_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each final model on an independent 10% Bernoulli sample of the images."""
    images, weights, runs, specs = _inputs(spark, folder)
    kept = images.sample(withReplacement=False, fraction=SAMPLE_FRACTION, seed=SAMPLE_SEED)
    m = S.score_final_models(kept, weights, runs, specs, S.model_metrics).select(
        "run_id", F.col("n_rows").alias("n_sampled"), F.col("accuracy").alias("accuracy_estimate")
    )
    return _with_all_runs(spark, folder, m).fillna(0, subset=["n_sampled"]).fillna(
        0.0, subset=["accuracy_estimate"]
    )


def save_final_models(weights: DataFrame, runs: DataFrame, specs: DataFrame, target: str) -> tuple[str, str]:
    """Write each run's final model as a weights table and the specs beside it."""
    blocks = W.final_models(weights).select("run_id", "name", "block", "values")
    shapes = W.shapes_of(weights)
    table = blocks.join(shapes, ["run_id", "name"]).join(runs.select("run_id", "spec_id"), "run_id")
    weights_path, spec_path = f"{target}/weights", f"{target}/specs"
    table.select("run_id", "spec_id", "name", "shape", "block", "values").write.mode("overwrite").parquet(
        weights_path
    )
    specs.join(table.select("spec_id").distinct(), "spec_id", "left_semi").write.mode("overwrite").parquet(spec_path)
    return weights_path, spec_path


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save every run's final model with its spec, read both back, and summarise each tensor."""
    _, weights, runs, specs = _inputs(spark, folder)
    target = job_folder(spark, "saved-models")
    weights_path, spec_path = save_final_models(weights, runs, specs, target)
    back = spark.read.parquet(weights_path)
    spec_back = spark.read.parquet(spec_path).select("spec_id")
    per_block = back.join(spec_back, "spec_id", "left_semi").select(
        "run_id",
        "spec_id",
        "name",
        "shape",
        F.size("values").cast("bigint").alias("n"),
        F.aggregate("values", F.lit(0.0), lambda a, v: a + v.cast("double")).alias("s"),
    )
    return per_block.groupBy("run_id", "spec_id", "name").agg(
        F.first("shape").alias("shape"), F.sum("n").alias("n_values"), F.sum("s").alias("value_sum")
    )


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save final models, load them back with their specs, check, score and write the metrics."""
    images, weights, runs, specs = _inputs(spark, folder)
    target = job_folder(spark, "evaluation")
    weights_path, spec_path = save_final_models(weights, runs, specs, target)
    saved = spark.read.parquet(weights_path)
    saved_specs = spark.read.parquet(spec_path)
    last_round = weights.groupBy("run_id").agg(F.max("round").alias("round"))
    blocks = saved.select("run_id", F.lit(0).alias("round"), "name", "block", "values")
    checks = S.checked_models(blocks, saved.select("run_id", "spec_id").distinct(), saved_specs)
    groups = S.gather_models(blocks, checks, S.load_specs(saved_specs))
    metrics = S.model_metrics(images, groups).select(
        "run_id", F.col("n_rows").alias("n_samples"), "loss", "accuracy"
    )
    scored_ok = checks.select("run_id", "ok")
    out = (
        last_round.join(scored_ok, "run_id", "left")
        .join(metrics, "run_id", "left")
        .select(
            "run_id",
            F.col("round").cast("int").alias("round"),
            F.when(F.col("ok"), F.coalesce("n_samples", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
                "n_samples"
            ),
            F.when(F.col("ok"), F.col("loss")).alias("loss"),
            F.when(F.col("ok"), F.coalesce("accuracy", F.lit(0.0))).alias("accuracy"),
        )
    )
    metrics_path = f"{target}/metrics"
    out.write.mode("overwrite").parquet(metrics_path)
    return spark.read.parquet(metrics_path)


def stored_final_model(spark: SparkSession, folder: str, run_id: int) -> S.LoadedModel | None:
    """A run's final model, or None when its weights do not fit its spec."""
    _, weights, runs, specs = _inputs(spark, folder)
    blocks = W.final_models(weights.filter(F.col("run_id") == run_id)).select("run_id", "round", "name", "block", "values")
    groups = S.gather_models(blocks, S.checked_models(blocks, runs, specs), S.load_specs(specs))
    return next(groups, [None])[0]


def classify_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Classes for sound images that came without a usable label, by the most accurate stored model.

    Copies of one arrival count once; a later resend keeps its own row.
    """
    best = evaluate_saved_model(spark, folder).filter("loss is not null").orderBy(F.desc("accuracy"), F.desc("run_id")).first()
    if best is None:
        return spark.createDataFrame([], "sample_id bigint, received_at timestamp, run_id bigint, logits array<float>, prediction int")
    unlabelled = load(spark, folder, "image_samples").filter("label is null or label not between 0 and 9")
    sound = drop_invalid_samples(unlabelled.withColumn("label", F.lit(0)))
    images = sound.select("sample_id", "received_at", "pixels").dropDuplicates(["sample_id", "received_at"])
    scored = S.with_prediction(S.append_logits(S.dealt(images), stored_final_model(spark, folder, best["run_id"])))
    return scored.select("sample_id", "received_at", F.lit(best["run_id"]).cast("bigint").alias("run_id"), "logits", "prediction")


def _round_history(spark: SparkSession, folder: str) -> DataFrame:
    images, weights, runs, specs = _inputs(spark, folder)
    models = W.round_models(weights).persist()
    try:
        blocks = models.select("run_id", "round", "name", "block", "values")
        groups = S.gather_models(blocks, S.checked_models(blocks, runs, specs), S.load_specs(specs))
        metrics = S.model_metrics(images, groups, ["run_id", "round"])
    finally:
        models.unpersist()
    # Shards written per round; round 0 has no shard, so it counts 0.
    n_shards = weights.groupBy("run_id", "round").agg(F.countDistinct("shard").alias("n_shards"))
    return n_shards.join(metrics, ["run_id", "round"], "left").select(
        "run_id",
        "round",
        F.col("n_shards").cast("int").alias("n_shards"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_samples"),
        "loss",
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
    )


def replay_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's global model of every stored round, scored on the evaluation images."""
    return _round_history(spark, folder)


def averaging_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Whether averaging pays: each round's averaged model against its shard models, on the evaluation images."""
    return S.averaging_gain(*_inputs(spark, folder))


def select_best_round(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the stored round (>= 1) with the best accuracy, beside the last round."""
    h = _round_history(spark, folder).filter(F.col("round") >= 1)
    best = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("accuracy"), F.asc("round")))
    last = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("round")))
    ranked = h.select("run_id", "round", "accuracy", best.alias("b"), last.alias("l"))
    b = ranked.filter("b = 1").select("run_id", F.col("round").alias("best_round"), F.col("accuracy").alias("best_accuracy"))
    lr = ranked.filter("l = 1").select("run_id", F.col("round").alias("last_round"), F.col("accuracy").alias("last_accuracy"))
    return b.join(lr, "run_id")
