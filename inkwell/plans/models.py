"""Jobs over the stored models of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.operators import weights as W
from inkwell.tables import load


def spec_tensor_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Every tensor each model spec defines, with its shape and value count."""
    return W.spec_tensor_shapes(load(spark, folder, "model_specs")).select("spec_id", "name", "shape", "n_values")


def model_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored model checked against its run's spec: tensors, blocks and value counts."""
    return W.model_completeness(
        load(spark, folder, "shard_weights"), load(spark, folder, "training_runs"), load(spark, folder, "model_specs")
    )


def nonfinite_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Stored blocks holding NaN or infinite values, with counts of each kind."""
    return W.nonfinite_weights(load(spark, folder, "shard_weights"))


def average_models(spark: SparkSession, folder: str) -> DataFrame:
    """Each training round's model: the unweighted element-wise mean of its shard models."""
    return W.average_models(load(spark, folder, "shard_weights"))


def round_weight_change(spark: SparkSession, folder: str) -> DataFrame:
    """How far each round moved a run's averaged model from the previous round."""
    return W.round_weight_change(load(spark, folder, "shard_weights"))


def shard_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each shard's model from its round's average."""
    return W.shard_divergence(load(spark, folder, "shard_weights"))


# ----------------------------------------------------------------------------------
# SQL statements of what the jobs above return, over the input tables as views.

SPEC_TENSORS_SQL = """
WITH conv AS (
  SELECT spec_id, i, conv_channels[i] AS c, CASE WHEN i = 1 THEN 1 ELSE conv_channels[i - 1] END AS c_in, kernel
  FROM (SELECT *, unnest(range(1, len(conv_channels) + 1)) AS i FROM model_specs)
), fc AS (
  SELECT spec_id, hidden, classes,
    (CASE WHEN len(conv_channels) = 0 THEN 1 ELSE conv_channels[len(conv_channels)] END)
      * (input_height // CAST(pow(pool, len(conv_channels)) AS INTEGER))
      * (input_width // CAST(pow(pool, len(conv_channels)) AS INTEGER)) AS flat
  FROM model_specs
)
SELECT spec_id, 'conv' || i || '.weight' AS name, CAST([c, c_in, kernel, kernel] AS INTEGER[]) AS shape,
  CAST(c * c_in * kernel * kernel AS BIGINT) AS n_values FROM conv
UNION ALL SELECT spec_id, 'conv' || i || '.bias', CAST([c] AS INTEGER[]), CAST(c AS BIGINT) FROM conv
UNION ALL SELECT spec_id, 'fc1.weight', CAST([coalesce(hidden, classes), flat] AS INTEGER[]),
  CAST(coalesce(hidden, classes) * flat AS BIGINT) FROM fc
UNION ALL SELECT spec_id, 'fc1.bias', CAST([coalesce(hidden, classes)] AS INTEGER[]), CAST(coalesce(hidden, classes) AS BIGINT) FROM fc
UNION ALL SELECT spec_id, 'fc2.weight', CAST([classes, hidden] AS INTEGER[]), CAST(classes * hidden AS BIGINT)
  FROM fc WHERE hidden IS NOT NULL
UNION ALL SELECT spec_id, 'fc2.bias', CAST([classes] AS INTEGER[]), CAST(classes AS BIGINT) FROM fc WHERE hidden IS NOT NULL
"""

DISTINCT_WEIGHTS_SQL = "SELECT DISTINCT ON (run_id, round, shard, name, block) * FROM shard_weights"

NONFINITE_BLOCKS_SQL = f"""
SELECT run_id, round, shard, name, block,
  CAST(len(list_filter(values, lambda v: isnan(v))) AS INTEGER) AS n_nan,
  CAST(len(list_filter(values, lambda v: v = 'inf'::FLOAT)) AS INTEGER) AS n_pos_inf,
  CAST(len(list_filter(values, lambda v: v = '-inf'::FLOAT)) AS INTEGER) AS n_neg_inf,
  CAST(len(values) AS INTEGER) AS n_values
FROM ({DISTINCT_WEIGHTS_SQL})
WHERE len(list_filter(values, lambda v: isnan(v) OR isinf(v))) > 0
"""

ROUND_VALUES_SQL = f"""
WITH d AS ({DISTINCT_WEIGHTS_SQL} WHERE round >= 1),
n AS (SELECT run_id, round, count(DISTINCT shard) AS n_shards FROM d GROUP BY ALL),
e AS (SELECT run_id, round, name, block, unnest(values)::DOUBLE AS v, unnest(range(len(values))) AS pos FROM d),
s AS (SELECT run_id, round, name, block, pos, sum(v) AS s FROM e GROUP BY ALL)
SELECT run_id, round, name, block, CAST(n_shards AS INTEGER) AS n_shards, pos, s / n_shards AS m
FROM s JOIN n USING (run_id, round)
"""

AVERAGED_MODELS_SQL = f"""
SELECT run_id, round, name, block, n_shards, list(CAST(m AS FLOAT) ORDER BY pos) AS values
FROM ({ROUND_VALUES_SQL}) GROUP BY run_id, round, name, block, n_shards
"""

MODEL_COMPLETENESS_SQL = f"""
WITH d AS ({DISTINCT_WEIGHTS_SQL}),
t AS (SELECT run_id, round, shard, name, sum(len(values)) AS got, count(*) AS nb, min(block) AS mn, max(block) AS mx
      FROM d GROUP BY ALL),
want AS (SELECT r.run_id, s.name, s.n_values FROM training_runs r JOIN ({SPEC_TENSORS_SQL}) s USING (spec_id)),
tot AS (SELECT run_id, sum(n_values) AS expected_values, count(*) AS n_expected FROM want GROUP BY run_id),
chk AS (SELECT t.*, w.n_values IS NOT NULL AND got = w.n_values AND mn = 0 AND mx + 1 = nb AS ok
        FROM t LEFT JOIN want w ON w.run_id = t.run_id AND w.name = t.name)
SELECT c.run_id, round, shard, CAST(count(*) AS INTEGER) AS n_tensors, CAST(sum(got) AS BIGINT) AS n_values,
  CAST(coalesce(any_value(expected_values), 0) AS BIGINT) AS expected_values,
  coalesce(bool_and(ok) AND count(*) = any_value(n_expected), false) AS complete
FROM chk c LEFT JOIN tot USING (run_id) GROUP BY c.run_id, round, shard
"""

ROUND_WEIGHT_CHANGE_SQL = f"""
WITH a AS (SELECT run_id, round, name, block, pos, CAST(CAST(m AS FLOAT) AS DOUBLE) AS m FROM ({ROUND_VALUES_SQL})),
z AS (SELECT run_id, 0 AS round, name, block, unnest(range(len(values))) AS pos, unnest(values)::DOUBLE AS m
      FROM ({DISTINCT_WEIGHTS_SQL} WHERE round = 0)),
models AS (SELECT * FROM a UNION ALL SELECT * FROM z),
diff AS (SELECT cur.run_id, cur.round, cur.m - prev.m AS d FROM models cur
         LEFT JOIN models prev ON prev.run_id = cur.run_id AND prev.round = cur.round - 1 AND prev.name = cur.name
           AND prev.block = cur.block AND prev.pos = cur.pos WHERE cur.round >= 1)
SELECT run_id, round, count(*) AS n_values,
  CASE WHEN bool_or(d IS NULL OR isnan(d) OR isinf(d)) THEN 'nan'::DOUBLE ELSE sqrt(sum(d * d)) END AS l2_change,
  CASE WHEN bool_or(d IS NULL OR isnan(d) OR isinf(d)) THEN 'nan'::DOUBLE ELSE max(abs(d)) END AS max_abs_change
FROM diff GROUP BY run_id, round
"""

SHARD_DIVERGENCE_SQL = f"""
WITH d AS ({DISTINCT_WEIGHTS_SQL} WHERE round >= 1),
e AS (SELECT run_id, round, shard, name, block, unnest(values)::DOUBLE AS v, unnest(range(len(values))) AS pos FROM d),
a AS (SELECT run_id, round, name, block, pos, CAST(CAST(m AS FLOAT) AS DOUBLE) AS a FROM ({ROUND_VALUES_SQL})),
j AS (SELECT e.run_id, e.round, e.shard, e.v, a.a FROM e JOIN a USING (run_id, round, name, block, pos)),
bad AS (SELECT run_id, round, bool_or(isnan(v) OR isinf(v)) AS bad FROM j GROUP BY ALL)
SELECT j.run_id, j.round, j.shard,
  CASE WHEN any_value(bad) THEN 'nan'::DOUBLE ELSE sqrt(sum((v - a) * (v - a))) END AS l2_distance,
  CASE WHEN any_value(bad) THEN 'nan'::DOUBLE ELSE max(abs(v - a)) END AS max_abs_distance
FROM j JOIN bad USING (run_id, round) GROUP BY j.run_id, j.round, j.shard
"""
