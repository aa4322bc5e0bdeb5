"""Validation, preparation and profiling of arriving samples.

All of these are column expressions plus grouped aggregations, so Spark combines
partial results on the map side before any shuffle, and a sender or sample that
holds a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.pixels import ink, normalized, reject_reason, scaled

SAMPLE_COLUMNS = ["sample_id", "source_id", "sent_at", "received_at", "height", "width", "pixels", "label"]
LATE_AFTER_SECONDS = 3600


def with_reject_reason(samples: DataFrame, name: str = "reason") -> DataFrame:
    return samples.withColumn(name, reject_reason())


def drop_invalid_samples(samples: DataFrame) -> DataFrame:
    """Rows with a 28 x 28 image of values 0..255 and a label 0..9, unchanged; repeats stay."""
    return samples.filter(reject_reason().isNull())


def sample_rejects(samples: DataFrame) -> DataFrame:
    """Every unusable row with the first reason it fails."""
    return (
        samples.select("sample_id", "source_id", "received_at", reject_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def validation_summary(samples: DataFrame) -> DataFrame:
    """Rows per sender and validation outcome ('valid' or the reject reason)."""
    return (
        samples.select("source_id", F.coalesce(reject_reason(), F.lit("valid")).alias("status"))
        .groupBy("source_id", "status")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def prepare_samples(samples: DataFrame) -> DataFrame:
    """The training table: valid rows with standardised float features."""
    return drop_invalid_samples(samples).select(
        "sample_id", normalized("pixels").alias("features"), "label"
    )


def scale_pixels(images: DataFrame) -> DataFrame:
    return images.select("sample_id", scaled("pixels").alias("features"), "label")


def normalize_pixels(images: DataFrame) -> DataFrame:
    return images.select("sample_id", normalized("pixels").alias("features"), "label")


def one_per_sample(samples: DataFrame, columns: list[str]) -> DataFrame:
    """One row per sample_id. Rows sharing a sample_id carry the same sample, so any copy
    represents it; duplicates collapse in the map-side partial aggregation."""
    rest = [c for c in columns if c != "sample_id"]
    return samples.groupBy("sample_id").agg(*[F.any_value(c).alias(c) for c in rest])


def valid_distinct_samples(samples: DataFrame, columns: list[str]) -> DataFrame:
    """Valid rows, one per sample_id, with the requested columns."""
    return one_per_sample(drop_invalid_samples(samples), columns)


def dedupe_replayed_samples(samples: DataFrame) -> DataFrame:
    """One row per sample with its earliest arrival and the number of copies received."""
    return samples.groupBy("sample_id").agg(
        F.any_value("source_id").alias("source_id"),
        F.any_value("sent_at").alias("sent_at"),
        F.any_value("height").alias("height"),
        F.any_value("width").alias("width"),
        F.any_value("pixels").alias("pixels"),
        F.any_value("label").alias("label"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def source_volume(samples: DataFrame) -> DataFrame:
    """Per sender: rows, distinct samples, resent and replayed rows, first and last arrival.

    Three levels of aggregation, each smaller than the last: distinct arrivals, then
    samples, then senders. No step gathers one sample's or one sender's rows in a task.
    """
    arrivals = samples.groupBy("source_id", "sample_id", "received_at").agg(F.count(F.lit(1)).alias("copies"))
    per_sample = arrivals.groupBy("source_id", "sample_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("arrivals"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return per_sample.groupBy("source_id").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_samples"),
        (F.sum("arrivals") - F.count(F.lit(1))).alias("n_resent"),
        (F.sum("rows") - F.sum("arrivals")).alias("n_replayed"),
        F.min("first_at").alias("first_received_at"),
        F.max("last_at").alias("last_received_at"),
    )


def late_arrivals(samples: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Distinct arrivals that landed more than ``late_after_seconds`` after they were sent."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("sent_at")
    return (
        samples.select("sample_id", "source_id", "sent_at", "received_at")
        .filter(delay_us > F.lit(late_after_seconds * 1_000_000))
        .dropDuplicates(["sample_id", "received_at"])
        .withColumn(
            "delay_seconds",
            ((F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)).cast("double"),
        )
    )


def label_distribution(samples: DataFrame) -> DataFrame:
    """Valid distinct samples per label and their share of all of them."""
    per_label = valid_distinct_samples(samples, ["sample_id", "label"]).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_samples")
    )
    # At most ten rows, so the total is a window over a single tiny partition.
    total = F.sum("n_samples").over(_whole())
    return per_label.withColumn("share", (F.col("n_samples") / total).cast("double"))


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()


def pixel_moments(samples: DataFrame) -> DataFrame:
    """Mean and population deviation of scaled pixel values over valid distinct samples.

    Each image is reduced to its sums before repeats are removed, so no pixels are shuffled.
    """
    sums = drop_invalid_samples(samples).select(
        "sample_id",
        F.size("pixels").cast("bigint").alias("n"),
        F.aggregate("pixels", F.lit(0.0), lambda acc, p: acc + p / F.lit(255.0)).alias("s1"),
        F.aggregate("pixels", F.lit(0.0), lambda acc, p: acc + (p / F.lit(255.0)) * (p / F.lit(255.0))).alias(
            "s2"
        ),
    )
    per_sample = one_per_sample(sums, sums.columns)
    agg = per_sample.agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("n_pixels"),
        F.sum("s1").alias("s1"),
        F.sum("s2").alias("s2"),
    )
    mean = F.col("s1") / F.col("n_pixels")
    var = F.greatest(F.col("s2") / F.col("n_pixels") - mean * mean, F.lit(0.0))
    return agg.select(
        "n_samples",
        "n_pixels",
        F.when(F.col("n_samples") > 0, mean).cast("double").alias("mean"),
        F.when(F.col("n_samples") > 0, F.sqrt(var)).cast("double").alias("std"),
    )


def duplicate_images(samples: DataFrame) -> DataFrame:
    """Groups of two or more valid samples whose pictures are equal value for value.

    Pictures are compared by the SHA-256 digest of their values, so no pixels are shuffled.
    """
    digest = F.sha2(F.array_join("pixels", ",").cast("binary"), 256)
    pictures = drop_invalid_samples(samples).select("sample_id", digest.alias("picture"), "label")
    return (
        one_per_sample(pictures, pictures.columns)
        .groupBy("picture")
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.min("sample_id").alias("group_id"),
            F.sort_array(F.collect_list("sample_id")).alias("sample_ids"),
            F.sort_array(F.collect_set("label")).alias("labels"),
        )
        .filter(F.col("n_samples") >= 2)
        .select(
            "group_id",
            "n_samples",
            "sample_ids",
            "labels",
            (F.size("labels") > 1).alias("conflicting"),
        )
    )


def approx_distinct_images(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per sender, valid rows and a HyperLogLog++ estimate of distinct pictures."""
    return (
        drop_invalid_samples(samples)
        .groupBy("source_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct(F.xxhash64("pixels"), rsd).alias("approx_distinct"),
        )
        .withColumn("approx_distinct", F.least("approx_distinct", "n_rows").cast("bigint"))
    )


def approx_ink_quantiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of total ink per class."""
    q = F.percentile_approx("ink", [0.1, 0.5, 0.9], accuracy)
    inks = drop_invalid_samples(samples).select("sample_id", "label", ink("pixels").alias("ink"))
    return (
        one_per_sample(inks, inks.columns)
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_samples"), q.alias("q"))
        .select(
            "label",
            "n_samples",
            F.col("q")[0].cast("bigint").alias("p10"),
            F.col("q")[1].cast("bigint").alias("p50"),
            F.col("q")[2].cast("bigint").alias("p90"),
        )
    )


def sender_quality(samples: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per sender and arrival day: rows, the share rejected for each reason, and the share late.

    One pass of map-side partial sums; the reasons become columns with a fixed list, so
    no pivot discovery job runs first.
    """
    from inkwell.functions.pixels import REJECT_REASONS

    reason = reject_reason()
    delay_us = F.unix_micros("received_at") - F.unix_micros("sent_at")
    base = samples.select(
        "source_id",
        F.to_date("received_at").alias("day"),
        reason.alias("reason"),
        (delay_us > F.lit(late_after_seconds * 1_000_000)).cast("long").alias("late"),
    )
    n = F.count(F.lit(1))
    aggs = [n.alias("n_rows"), (F.sum("late") / n).alias("late_share"), (F.count("reason") / n).alias("reject_share")]
    aggs += [(F.count(F.when(F.col("reason") == r, 1)) / n).alias(f"{r}_share") for r in REJECT_REASONS]
    return base.groupBy("source_id", "day").agg(*aggs)


def daily_label_share(samples: DataFrame) -> DataFrame:
    """Class balance per arrival day of the valid distinct samples, to spot drift in what senders send."""
    first = drop_invalid_samples(samples).groupBy("sample_id").agg(
        F.min("received_at").alias("received_at"), F.any_value("label").alias("label")
    )
    per = first.groupBy(F.to_date("received_at").alias("day"), "label").agg(F.count(F.lit(1)).alias("n_samples"))
    from pyspark.sql import Window

    return per.withColumn("share", (F.col("n_samples") / F.sum("n_samples").over(Window.partitionBy("day"))).cast("double"))
