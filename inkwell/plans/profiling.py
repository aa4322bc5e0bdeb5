"""Jobs that validate, prepare and profile the arriving samples table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import labels, ordering, samples
from inkwell.session import job_folder
from inkwell.tables import load

SHARDS = 12
SEND_BATCH = 500  # rows per send batch
TAKE = 20_000  # samples the sender takes


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "image_samples")


def drop_invalid_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows of image_samples, unchanged, repeats kept."""
    return samples.drop_invalid_samples(_samples(spark, folder)).select(*samples.SAMPLE_COLUMNS)


def sample_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable rows of image_samples with the first failing reason."""
    return samples.sample_rejects(_samples(spark, folder))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per sender and validation outcome: 'valid' or the first reason a row fails."""
    return samples.validation_summary(_samples(spark, folder))


def prepare_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training table and read it back: every valid row with standardised float features."""
    target = job_folder(spark, "prepared")
    samples.prepare_samples(_samples(spark, folder)).write.parquet(target)
    return spark.read.parquet(target)


def scale_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation images with pixels mapped to single-precision floats in [0, 1]."""
    return samples.scale_pixels(load(spark, folder, "holdout_images"))


def normalize_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation images with pixels scaled and standardised with the fixed mean and deviation."""
    return samples.normalize_pixels(load(spark, folder, "holdout_images"))


def source_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender: rows, distinct samples, resent and replayed rows, first and last arrival."""
    return samples.source_volume(_samples(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct arrivals that landed more than an hour after they were sent, with the delay."""
    return samples.late_arrivals(_samples(spark, folder))


def dedupe_replayed_samples(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sample with its earliest arrival and the number of copies received."""
    return samples.dedupe_replayed_samples(_samples(spark, folder))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Valid distinct samples per label and their share of all of them."""
    return samples.label_distribution(_samples(spark, folder))


def duplicate_images(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of valid samples with identical pictures under different ids, flagging label conflicts."""
    return samples.duplicate_images(_samples(spark, folder))


def pixel_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of scaled pixel values over valid distinct samples."""
    return samples.pixel_moments(_samples(spark, folder))


def approx_distinct_images(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender, valid rows and a HyperLogLog estimate of the distinct pictures among them."""
    return samples.approx_distinct_images(_samples(spark, folder))


def approx_ink_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per label, approximate 10th, 50th and 90th percentiles of total ink per valid distinct image."""
    return samples.approx_ink_quantiles(_samples(spark, folder))


def take_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20,000 samples by ascending id, each as its earliest-received row."""
    return ordering.take_samples(_samples(spark, folder), TAKE)


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sample ids in ascending order cut into consecutive send batches of 500."""
    return ordering.assign_batches(_samples(spark, folder), SEND_BATCH)


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Valid distinct samples dealt out evenly to shards 0..11, in order of their ids."""
    return ordering.assign_shards(_samples(spark, folder), SHARDS)


def find_wrong_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid sample classified by a model that never saw its picture, to find labels that are probably wrong."""
    return labels.find_wrong_labels(samples.drop_invalid_samples(_samples(spark, folder)))


def shard_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows (repeats counted) per shard ``sample_id mod 12``, empty shards included."""
    valid = samples.drop_invalid_samples(_samples(spark, folder))
    return ordering.shard_sizes(valid.select(F.pmod("sample_id", F.lit(SHARDS)).cast("int").alias("shard")), SHARDS)


def shard_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows per shard of every training run, and how far the largest and smallest shard are apart."""
    valid = samples.drop_invalid_samples(_samples(spark, folder))
    return ordering.shard_balance(valid, load(spark, folder, "training_runs"))


def sender_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender and day: rows, reject share per reason, and the share that arrived late."""
    return samples.sender_quality(_samples(spark, folder))


def daily_label_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day and label: valid distinct samples and their share of the day."""
    return samples.daily_label_share(_samples(spark, folder))

# ----------------------------------------------------------------------------------
# SQL statements of what the jobs above return, over the input tables as views. Tests
# run them in DuckDB and compare.

REJECT_REASON_SQL = """CASE
  WHEN pixels IS NULL THEN 'null_pixels'
  WHEN label IS NULL THEN 'null_label'
  WHEN label < 0 OR label > 9 THEN 'label_range'
  WHEN len(pixels) <> height * width THEN 'length_mismatch'
  WHEN NOT coalesce(list_bool_and(list_transform(pixels, lambda p: coalesce(p >= 0 AND p <= 255, false))), true)
    THEN 'pixel_range'
  WHEN height <> 28 OR width <> 28 THEN 'shape'
END"""

NORMALIZED_SQL = "list_transform(pixels, lambda p: CAST((p / 255.0 - 0.1307) / 0.3081 AS FLOAT))"

VALID_SAMPLES_SQL = f"""
SELECT sample_id, source_id, sent_at, received_at, height, width, pixels, label
FROM image_samples WHERE ({REJECT_REASON_SQL}) IS NULL
"""

SAMPLE_REJECTS_SQL = f"""
SELECT sample_id, source_id, received_at, reason
FROM (SELECT *, {REJECT_REASON_SQL} AS reason FROM image_samples)
WHERE reason IS NOT NULL
"""

VALIDATION_SUMMARY_SQL = f"""
SELECT source_id, coalesce({REJECT_REASON_SQL}, 'valid') AS status, count(*) AS n_rows
FROM image_samples GROUP BY ALL
"""

PREPARED_SAMPLES_SQL = f"""
SELECT sample_id, {NORMALIZED_SQL} AS features, label
FROM image_samples WHERE ({REJECT_REASON_SQL}) IS NULL
"""

SCALED_HOLDOUT_SQL = """
SELECT sample_id, list_transform(pixels, lambda p: CAST(p / 255.0 AS FLOAT)) AS features, label FROM holdout_images
"""

NORMALIZED_HOLDOUT_SQL = f"SELECT sample_id, {NORMALIZED_SQL} AS features, label FROM holdout_images"

SOURCE_VOLUME_SQL = """
SELECT source_id, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples,
  count(DISTINCT (sample_id, received_at)) - count(DISTINCT sample_id) AS n_resent,
  count(*) - count(DISTINCT (sample_id, received_at)) AS n_replayed,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM image_samples GROUP BY source_id
"""

LATE_ARRIVALS_SQL = """
SELECT DISTINCT sample_id, source_id, sent_at, received_at,
  (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay_seconds
FROM image_samples WHERE epoch_us(received_at) - epoch_us(sent_at) > 3600000000
"""

DEDUPED_SAMPLES_SQL = """
SELECT sample_id, any_value(source_id) AS source_id, any_value(sent_at) AS sent_at, any_value(height) AS height,
  any_value(width) AS width, any_value(pixels) AS pixels, any_value(label) AS label,
  min(received_at) AS first_received_at, count(*) AS n_copies
FROM image_samples GROUP BY sample_id
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH d AS (SELECT DISTINCT sample_id, label FROM image_samples WHERE ({REJECT_REASON_SQL}) IS NULL)
SELECT label, count(*) AS n_samples, count(*) / sum(count(*)) OVER () AS share FROM d GROUP BY label
"""

PIXEL_MOMENTS_SQL = f"""
WITH d AS (
  SELECT sample_id, any_value(pixels) AS px FROM image_samples
  WHERE ({REJECT_REASON_SQL}) IS NULL GROUP BY sample_id
), v AS (SELECT unnest(px) / 255.0 AS x FROM d)
SELECT (SELECT count(*) FROM d) AS n_samples, count(x) AS n_pixels, avg(x) AS mean, stddev_pop(x) AS std FROM v
"""

DUPLICATE_IMAGES_SQL = f"""
WITH d AS (
  SELECT sample_id, any_value(pixels) AS px, any_value(label) AS label FROM image_samples
  WHERE ({REJECT_REASON_SQL}) IS NULL GROUP BY sample_id
)
SELECT min(sample_id) AS group_id, count(*) AS n_samples, list_sort(list(sample_id)) AS sample_ids,
  list_sort(list(DISTINCT label)) AS labels, count(DISTINCT label) > 1 AS conflicting
FROM d GROUP BY px HAVING count(*) >= 2
"""

FIRST_SAMPLES_SQL = """
SELECT sample_id, arg_min(label, received_at) AS label, arg_min(height, received_at) AS height,
  arg_min(width, received_at) AS width, arg_min(pixels, received_at) AS pixels
FROM image_samples
WHERE sample_id IN (SELECT DISTINCT sample_id FROM image_samples ORDER BY sample_id LIMIT 20000)
GROUP BY sample_id
"""

SEND_BATCHES_SQL = """
SELECT sample_id, CAST(k // 500 AS BIGINT) AS batch_no, CAST(k % 500 AS INTEGER) AS position
FROM (SELECT sample_id, row_number() OVER (ORDER BY sample_id) - 1 AS k FROM (SELECT DISTINCT sample_id FROM image_samples))
"""

SHARD_ASSIGNMENT_SQL = f"""
WITH v AS (SELECT DISTINCT sample_id FROM image_samples WHERE ({REJECT_REASON_SQL}) IS NULL)
SELECT sample_id, CAST((row_number() OVER (ORDER BY sample_id) - 1) % 12 AS INTEGER) AS shard FROM v
"""

SHARD_SIZES_SQL = f"""
WITH v AS (SELECT ((sample_id % 12) + 12) % 12 AS shard FROM image_samples WHERE ({REJECT_REASON_SQL}) IS NULL)
SELECT CAST(s.range AS INTEGER) AS shard, count(v.shard) AS n_rows, (SELECT count(*) FROM v) AS total_rows
FROM range(12) s LEFT JOIN v ON v.shard = s.range GROUP BY s.range
"""

SHARD_BALANCE_SQL = f"""
WITH v AS (SELECT sample_id FROM image_samples WHERE ({REJECT_REASON_SQL}) IS NULL),
r AS (SELECT DISTINCT run_id, n_shards FROM training_runs WHERE n_shards >= 1),
g AS (SELECT run_id, n_shards, CAST(unnest(range(n_shards)) AS INTEGER) AS shard FROM r),
c AS (
  SELECT k.n_shards, ((sample_id % k.n_shards) + k.n_shards) % k.n_shards AS shard, count(*) AS n
  FROM v, (SELECT DISTINCT n_shards FROM r) k GROUP BY ALL
), s AS (SELECT g.run_id, g.shard, coalesce(c.n, 0) AS n_rows FROM g LEFT JOIN c ON c.n_shards = g.n_shards AND c.shard = g.shard)
SELECT run_id, shard, n_rows, min(n_rows) OVER w AS smallest, max(n_rows) OVER w AS largest,
  max(n_rows) OVER w - min(n_rows) OVER w AS spread
FROM s WINDOW w AS (PARTITION BY run_id)
"""

SENDER_QUALITY_SQL = f"""
SELECT source_id, CAST(received_at AS DATE) AS day, count(*) AS n_rows,
  avg(CASE WHEN epoch_us(received_at) - epoch_us(sent_at) > 3600000000 THEN 1 ELSE 0 END) AS late_share,
  count({REJECT_REASON_SQL}) / count(*) AS reject_share,
  avg(CASE WHEN ({REJECT_REASON_SQL}) = 'null_pixels' THEN 1 ELSE 0 END) AS null_pixels_share,
  avg(CASE WHEN ({REJECT_REASON_SQL}) = 'null_label' THEN 1 ELSE 0 END) AS null_label_share,
  avg(CASE WHEN ({REJECT_REASON_SQL}) = 'label_range' THEN 1 ELSE 0 END) AS label_range_share,
  avg(CASE WHEN ({REJECT_REASON_SQL}) = 'length_mismatch' THEN 1 ELSE 0 END) AS length_mismatch_share,
  avg(CASE WHEN ({REJECT_REASON_SQL}) = 'pixel_range' THEN 1 ELSE 0 END) AS pixel_range_share,
  avg(CASE WHEN ({REJECT_REASON_SQL}) = 'shape' THEN 1 ELSE 0 END) AS shape_share
FROM image_samples GROUP BY ALL
"""

DAILY_LABEL_SHARE_SQL = f"""
WITH f AS (
  SELECT sample_id, min(received_at) AS received_at, any_value(label) AS label FROM image_samples
  WHERE ({REJECT_REASON_SQL}) IS NULL GROUP BY sample_id
), p AS (SELECT CAST(received_at AS DATE) AS day, label, count(*) AS n_samples FROM f GROUP BY ALL)
SELECT day, label, n_samples, n_samples / sum(n_samples) OVER (PARTITION BY day) AS share FROM p
"""
