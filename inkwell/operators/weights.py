"""Operators over stored models: specs, completeness, averaging and distances.

A model is stored as rows ``(run_id, round, shard, name, shape, block, values)``; a
tensor is its blocks joined in block order, row-major in its shape. Averaging and
distances work block by block on arrays of at most 4,096 values: a block's shard
copies are summed element-wise, and blocks are compared by joining on their key, so
values are never exploded into rows and no model is assembled in one task or on the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 4096
MODEL_KEYS = ["run_id", "round", "shard", "name", "block"]


def dedupe_weights(weights: DataFrame) -> DataFrame:
    """Rows written twice by a restart are identical; keep one of each."""
    return weights.dropDuplicates(MODEL_KEYS)


# ------------------------------------------------------------------ specs


def spec_tensor_shapes(specs: DataFrame) -> DataFrame:
    """Every tensor each spec defines, in layer order, with its shape and value count.

    Built with array expressions per spec row: convolution tensors from the channel
    list, then dense layers from the side left after pooling, the hidden width and
    the class count.
    """
    s = specs.select(
        "spec_id",
        "input_height",
        "input_width",
        F.coalesce("conv_channels", F.array().cast("array<int>")).alias("ch"),
        "kernel",
        "pool",
        "hidden",
        "classes",
    )
    n_conv = F.size("ch")
    conv = s.select(
        "spec_id",
        F.posexplode("ch").alias("i", "c"),
        F.col("ch"),
        "kernel",
    ).select(
        "spec_id",
        F.col("i"),
        F.col("c"),
        F.when(F.col("i") == 0, F.lit(1)).otherwise(F.element_at("ch", F.col("i"))).alias("c_in"),
        "kernel",
    )
    conv_tensors = conv.select(
        "spec_id",
        F.explode(
            F.array(
                F.struct(
                    (F.col("i") * 2).alias("order"),
                    F.concat(F.lit("conv"), (F.col("i") + 1).cast("string"), F.lit(".weight")).alias("name"),
                    F.array(F.col("c"), F.col("c_in"), F.col("kernel"), F.col("kernel")).alias("shape"),
                ),
                F.struct(
                    (F.col("i") * 2 + 1).alias("order"),
                    F.concat(F.lit("conv"), (F.col("i") + 1).cast("string"), F.lit(".bias")).alias("name"),
                    F.array(F.col("c")).alias("shape"),
                ),
            )
        ).alias("t"),
    )
    scale = F.pow(F.col("pool").cast("double"), n_conv.cast("double")).cast("int")
    side_h = F.floor(F.col("input_height") / scale).cast("int")
    side_w = F.floor(F.col("input_width") / scale).cast("int")
    last_c = F.when(n_conv == 0, F.lit(1)).otherwise(F.element_at("ch", -1))
    dense = s.select(
        "spec_id",
        (n_conv * 2).alias("base"),
        (last_c * side_h * side_w).alias("flat"),
        "hidden",
        "classes",
    )
    fc_layers = F.when(
        F.col("hidden").isNull(),
        F.array(F.struct(F.lit(1).alias("j"), F.col("flat").alias("n_in"), F.col("classes").alias("n_out"))),
    ).otherwise(
        F.array(
            F.struct(F.lit(1).alias("j"), F.col("flat").alias("n_in"), F.col("hidden").alias("n_out")),
            F.struct(F.lit(2).alias("j"), F.col("hidden").alias("n_in"), F.col("classes").alias("n_out")),
        )
    )
    fc = dense.select("spec_id", "base", F.explode(fc_layers).alias("l"))
    fc_tensors = fc.select(
        "spec_id",
        F.explode(
            F.array(
                F.struct(
                    (F.col("base") + (F.col("l.j") - 1) * 2).alias("order"),
                    F.concat(F.lit("fc"), F.col("l.j").cast("string"), F.lit(".weight")).alias("name"),
                    F.array(F.col("l.n_out"), F.col("l.n_in")).alias("shape"),
                ),
                F.struct(
                    (F.col("base") + (F.col("l.j") - 1) * 2 + 1).alias("order"),
                    F.concat(F.lit("fc"), F.col("l.j").cast("string"), F.lit(".bias")).alias("name"),
                    F.array(F.col("l.n_out")).alias("shape"),
                ),
            )
        ).alias("t"),
    )
    return conv_tensors.unionByName(fc_tensors).select(
        "spec_id",
        F.col("t.order").cast("int").alias("tensor_order"),
        F.col("t.name").alias("name"),
        F.col("t.shape").cast("array<int>").alias("shape"),
        F.aggregate("t.shape", F.lit(1).cast("bigint"), lambda a, x: a * x.cast("bigint")).alias("n_values"),
    )


def run_spec_tensors(runs: DataFrame, specs: DataFrame) -> DataFrame:
    """Expected tensors of each run, from its spec."""
    return runs.select("run_id", "spec_id").join(spec_tensor_shapes(specs), "spec_id")


def model_completeness(weights: DataFrame, runs: DataFrame, specs: DataFrame) -> DataFrame:
    """Each stored model (run, round, shard) checked against its run's spec."""
    w = dedupe_weights(weights)
    per_tensor = w.groupBy("run_id", "round", "shard", "name").agg(
        F.sum(F.size("values")).cast("bigint").alias("got"),
        F.count(F.lit(1)).alias("n_blocks"),
        F.min("block").alias("min_block"),
        F.max("block").alias("max_block"),
    )
    expected = run_spec_tensors(runs, specs).select("run_id", "name", F.col("n_values").alias("want"))
    totals = expected.groupBy("run_id").agg(
        F.sum("want").cast("bigint").alias("expected_values"), F.count(F.lit(1)).alias("n_expected")
    )
    checked = per_tensor.join(expected, ["run_id", "name"], "left").withColumn(
        "ok",
        F.col("want").isNotNull()
        & (F.col("got") == F.col("want"))
        & (F.col("min_block") == 0)
        & (F.col("max_block") + 1 == F.col("n_blocks")),
    )
    per_model = checked.groupBy("run_id", "round", "shard").agg(
        F.count(F.lit(1)).cast("int").alias("n_tensors"),
        F.sum("got").cast("bigint").alias("n_values"),
        F.bool_and("ok").alias("all_ok"),
    )
    return per_model.join(totals, "run_id", "left").select(
        "run_id",
        "round",
        "shard",
        "n_tensors",
        "n_values",
        F.coalesce("expected_values", F.lit(0).cast("bigint")).alias("expected_values"),
        (F.coalesce(F.col("all_ok"), F.lit(False)) & (F.col("n_tensors") == F.col("n_expected")))
        .alias("complete"),
    ).fillna(False, subset=["complete"])


def nonfinite_weights(weights: DataFrame) -> DataFrame:
    """Stored blocks holding NaN or infinite values, with counts of each kind."""
    inf = F.lit(float("inf"))
    counted = dedupe_weights(weights).select(
        *MODEL_KEYS,
        F.size(F.filter("values", lambda v: F.isnan(v))).alias("n_nan"),
        F.size(F.filter("values", lambda v: v == inf)).alias("n_pos_inf"),
        F.size(F.filter("values", lambda v: v == -inf)).alias("n_neg_inf"),
        F.size("values").alias("n_values"),
    )
    return counted.filter((F.col("n_nan") + F.col("n_pos_inf") + F.col("n_neg_inf")) > 0)


# ------------------------------------------------------------------ averaging


def _elementwise_sum(arrays: str):
    """Element-wise double sum of the arrays in a list column (one block's shard copies)."""
    zero = F.array_repeat(F.lit(0.0), F.size(F.element_at(F.col(arrays), 1)))
    return F.aggregate(arrays, zero, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b.cast("double")))


def average_models(weights: DataFrame) -> DataFrame:
    """Element-wise mean over each round's shards (rounds >= 1), unweighted by shard size.

    A block's shard copies are gathered as arrays (a group is at most one block per
    shard of the run) and summed element-wise, so values are never exploded into rows.
    A block written twice by one shard (a restart) counts once: copies are sorted by
    shard and only the first of each shard is kept. The divisor is the number of
    distinct shards written for the round; NaN and infinities propagate by IEEE
    arithmetic.
    """
    w = weights.filter(F.col("round") >= 1)
    n_shards = w.groupBy("run_id", "round").agg(F.countDistinct("shard").cast("int").alias("n_shards"))
    copies = w.groupBy("run_id", "round", "name", "block").agg(
        F.array_sort(F.collect_list(F.struct("shard", "values"))).alias("_c")
    )
    first_per_shard = F.filter(
        "_c", lambda c, i: (i == 0) | (c["shard"] != F.element_at(F.col("_c"), i)["shard"])
    )
    summed = copies.select(
        "run_id", "round", "name", "block", F.transform(first_per_shard, lambda c: c["values"]).alias("_arrays")
    ).select("run_id", "round", "name", "block", _elementwise_sum("_arrays").alias("_sum"))
    return summed.join(n_shards, ["run_id", "round"]).select(
        "run_id",
        "round",
        "name",
        "block",
        "n_shards",
        F.transform("_sum", lambda v: (v / F.col("n_shards")).cast("float")).alias("values"),
    )


def round_models(weights: DataFrame) -> DataFrame:
    """Every round's global model: round 0 as stored, later rounds averaged over shards."""
    start = dedupe_weights(weights.filter(F.col("round") == 0)).select(
        "run_id", "round", "name", "block", F.lit(0).alias("n_shards"), "values"
    )
    return start.unionByName(average_models(weights))


def final_round_weights(weights: DataFrame) -> DataFrame:
    """Only the rows of each run's largest written round."""
    last = weights.groupBy("run_id").agg(F.max("round").alias("round"))
    return weights.join(last, ["run_id", "round"], "left_semi")


def final_models(weights: DataFrame) -> DataFrame:
    """Each run's final model as blocks: the mean of its last round, or its round-0 tensors."""
    return round_models(final_round_weights(weights))


def shapes_of(weights: DataFrame) -> DataFrame:
    """The stored shape of each (run, name)."""
    return weights.groupBy("run_id", "name").agg(F.first("shape").alias("shape"))


def tensors_from_blocks(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Join each tensor's blocks in block order into one ``values`` array.

    A group is one tensor, whose size the spec bounds.
    """
    return blocks.groupBy(*keys, "name").agg(
        F.flatten(
            F.transform(F.sort_array(F.collect_list(F.struct("block", "values"))), lambda e: e["values"])
        ).alias("values")
    )


def _block_differences(left: str, right: str):
    """Per block pair: value count, summed squared difference, largest absolute difference,
    and whether any difference is missing or not finite, all in double precision."""
    d = F.zip_with(F.col(left), F.col(right), lambda a, b: a.cast("double") - b.cast("double"))
    inf = F.lit(float("inf"))
    bad = F.col(right).isNull() | F.exists(d, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == inf))
    return [
        F.size(left).cast("bigint").alias("_n"),
        F.aggregate(d, F.lit(0.0), lambda acc, x: acc + x * x).alias("_sq"),
        F.array_max(F.transform(d, lambda x: F.abs(x))).alias("_mx"),
        F.coalesce(bad, F.lit(True)).alias("_bad"),
    ]


def round_weight_change(weights: DataFrame) -> DataFrame:
    """Norm and largest absolute change of each run's averaged model from the previous round.

    Each block is joined with the same block of the previous round's model and compared
    as arrays; NaN when any compared value is not finite.
    """
    models = round_models(weights).select("run_id", "round", "name", "block", "values")
    prev = models.select(
        "run_id", (F.col("round") + 1).alias("round"), "name", "block", F.col("values").alias("_prev")
    )
    pairs = models.filter(F.col("round") >= 1).join(prev, ["run_id", "round", "name", "block"], "left")
    per_block = pairs.select("run_id", "round", *_block_differences("values", "_prev"))
    nan = F.lit(float("nan"))
    bad = F.max(F.col("_bad").cast("int")) == 1
    return per_block.groupBy("run_id", "round").agg(
        F.sum("_n").alias("n_values"),
        F.when(bad, nan).otherwise(F.sqrt(F.sum("_sq"))).alias("l2_change"),
        F.when(bad, nan).otherwise(F.max("_mx")).alias("max_abs_change"),
    )


def shard_divergence(weights: DataFrame) -> DataFrame:
    """Distance of each shard's model from its round's average, block by block as arrays.

    NaN when any value of the round, in any shard, is not finite.
    """
    w = dedupe_weights(weights.filter(F.col("round") >= 1)).select(
        "run_id", "round", "shard", "name", "block", "values"
    )
    avg = average_models(weights).select("run_id", "round", "name", "block", F.col("values").alias("_avg"))
    per_block = w.join(avg, ["run_id", "round", "name", "block"]).select(
        "run_id", "round", "shard", *_block_differences("values", "_avg")
    )
    per = per_block.groupBy("run_id", "round", "shard").agg(
        F.sqrt(F.sum("_sq")).alias("l2"), F.max("_mx").alias("mx"), F.max(F.col("_bad").cast("int")).alias("bad")
    )
    round_bad = F.max("bad").over(Window.partitionBy("run_id", "round"))
    nan = F.lit(float("nan"))
    return per.select(
        "run_id",
        "round",
        "shard",
        F.when(round_bad == 1, nan).otherwise(F.col("l2")).alias("l2_distance"),
        F.when(round_bad == 1, nan).otherwise(F.col("mx")).alias("max_abs_distance"),
    )
