"""Jobs over the landing folders' chunk files and the IDX image sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators.landed import training_rows_from_landing
from inkwell.operators.ordering import dense_ordinal
from inkwell.operators.pictures import merge_pictures
from inkwell.operators.samples import drop_invalid_samples
from inkwell.sources import chunks as C
from inkwell.sources import idx as X
from inkwell.sources.chunk_sink import write_chunk_files
from inkwell.session import job_folder
from inkwell.tables import load

LANDING_CHUNK = 1000  # rows per landing chunk
EXPORT_CHUNK = 1000
PARQUET_CHUNK = 500  # rows per chunk of the receiver's default
IDX_TAKE = 20_000


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per image of every readable chunk file in the landing table."""
    return C.read_chunks(load(spark, folder, "chunk_files"))


def chunk_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every chunk file that yields no rows, with the first reason."""
    return C.chunk_rejects(load(spark, folder, "chunk_files"))


def chunk_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per chunk file: folder, name parts, size, and decoded rows or the rejection reason."""
    return C.chunk_inventory(load(spark, folder, "chunk_files"))


def chunk_counter_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk counters missing between each landing folder's smallest and largest counter."""
    return C.chunk_counter_gaps(load(spark, folder, "chunk_files"))


def read_idx_images(spark: SparkSession, folder: str) -> DataFrame:
    """One row per image record of every valid IDX set, with its label."""
    return X.read_idx_images(load(spark, folder, "idx_files"))


def idx_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each IDX file's header checked against its bytes and its partner file."""
    return X.idx_file_check(load(spark, folder, "idx_files"))


def merge_image_sources(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every picture that arrived, landed as a chunk or came in an IDX set, once, with an undisputed label.

    The table is written under ``target`` as ``pictures``, one folder per status, so disputed pictures and those
    of the evaluation set are listed beside it; damaged files are listed as ``damaged_chunks`` and ``damaged_sets``.
    """
    target = target or job_folder(spark, "merged-pictures")
    chunks, sets = load(spark, folder, "chunk_files"), load(spark, folder, "idx_files")
    C.chunk_rejects(chunks).write.parquet(f"{target}/damaged_chunks")
    X.idx_file_check(sets).where("not ok").write.parquet(f"{target}/damaged_sets")
    sources = {
        "samples": drop_invalid_samples(load(spark, folder, "image_samples")),
        "chunks": training_rows_from_landing(chunks),
        "idx": X.read_idx_images(sets).where("height = 28 and width = 28 and label between 0 and 9"),
    }
    merged = merge_pictures(sources, load(spark, folder, "holdout_images"))
    merged.write.partitionBy("status").parquet(f"{target}/pictures")
    usable = spark.read.schema(merged.schema).parquet(f"{target}/pictures").where("status = 'usable'")
    return usable.select("picture_id", "pixels", "label", "n_samples", "n_chunks", "n_idx")


def ranked_rows(rows: DataFrame, group: str, order: str, name: str = "k") -> DataFrame:
    """Global 0-based position of rows ordered by (group, order) where ``order`` counts 0.. within a group.

    The offsets are a running total over one row per group (one per data set).
    """
    from pyspark.sql import Window

    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        group, F.coalesce(F.sum("_n").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    return rows.join(offsets, group).withColumn(name, (F.col("_off") + F.col(order)).cast("bigint")).drop(
        "_off"
    )


def land_images(images: DataFrame, target: str, first: int | None = None) -> None:
    """Write images, or the ``first`` ones, in (set, record) order as landing chunks of 1,000 rows under ``target``."""
    ranked = ranked_rows(images, "set", "record")
    if first is not None:
        ranked = ranked.filter(F.col("k") < first)
    rows = ranked.select(
        (F.col("k") / LANDING_CHUNK).cast("int").alias("chunk_no"),
        (F.col("k") % LANDING_CHUNK).cast("int").alias("pos"),
        F.col("k").alias("sample_id"),
        "pixels",
        "label",
    )
    write_chunk_files(rows, target, LANDING_CHUNK)


def idx_to_landing_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Take the first 20,000 IDX images in (set, record) order and land them as chunks of 1,000."""
    target = job_folder(spark, "landing")
    land_images(X.read_idx_images(load(spark, folder, "idx_files")), target, IDX_TAKE)
    back = C.landing_files(spark, target)
    summary = C.exported_chunk_summary(back)
    return summary.select(
        F.col("counter").alias("chunk_no"),
        "n_rows",
        (F.col("n_rows") < LANDING_CHUNK).alias("is_final"),
        "label_sum",
        "pixel_sum",
    )


def _holdout_chunks(spark: SparkSession, folder: str, size: int) -> DataFrame:
    images = load(spark, folder, "holdout_images")
    ranked = dense_ordinal(images.select("sample_id"), "sample_id", name="k")
    return images.join(ranked, "sample_id").withColumn("chunk_id", (F.col("k") / size).cast("int")).withColumn(
        "pos", (F.col("k") % size).cast("int")
    )


def write_npz_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Export the evaluation images as numbered landing chunks of 1,000 and read them back."""
    rows = _holdout_chunks(spark, folder, EXPORT_CHUNK)
    target = job_folder(spark, "export")
    write_chunk_files(rows.withColumnRenamed("chunk_id", "chunk_no"), target, EXPORT_CHUNK)
    return C.exported_chunk_summary(C.landing_files(spark, target))


def write_sample_chunks(rows: DataFrame, target: str, chunk_col: str = "chunk_id") -> None:
    """Write rows as Parquet, one file group per chunk, replacing what the target held."""
    rows.repartition(chunk_col).write.mode("overwrite").partitionBy(chunk_col).parquet(target)


def write_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the evaluation images as Parquet chunks of 500 in id order, then summarise the read-back."""
    rows = _holdout_chunks(spark, folder, PARQUET_CHUNK).select(
        "chunk_id", "sample_id", "height", "width", "pixels", "label"
    )
    target = job_folder(spark, "chunks")
    write_sample_chunks(rows, target)
    back = spark.read.parquet(target)
    return back.groupBy("chunk_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.min("sample_id").alias("first_sample_id"),
        F.max("sample_id").alias("last_sample_id"),
        F.sum("label").cast("bigint").alias("label_sum"),
        F.sum(F.aggregate("pixels", F.lit(0).cast("bigint"), lambda a, p: a + p.cast("bigint"))).cast("bigint").alias(
            "pixel_sum"
        ),
    ).select(F.col("chunk_id").cast("int").alias("chunk_id"), "n_rows", "first_sample_id", "last_sample_id", "label_sum", "pixel_sum")


# SQL statement of the Parquet chunks of the evaluation images.
HOLDOUT_CHUNKS_SQL = """
WITH r AS (SELECT *, dense_rank() OVER (ORDER BY sample_id) - 1 AS k FROM holdout_images)
SELECT CAST(k // 500 AS INTEGER) AS chunk_id, count(*) AS n_rows, min(sample_id) AS first_sample_id,
  max(sample_id) AS last_sample_id, sum(label) AS label_sum, sum(list_sum(pixels)) AS pixel_sum
FROM r GROUP BY 1
"""

# SQL statement of the counter gaps, over the chunk_files table as a view.
CHUNK_COUNTER_GAPS_SQL = r"""
WITH f AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file_name
  FROM chunk_files WHERE path LIKE '%.npz'
), c AS (
  SELECT folder, CAST(regexp_extract(file_name, '^chunk_(\d+)_(final_)?(\d+)\.npz$', 1) AS INTEGER) AS counter
  FROM f WHERE regexp_matches(file_name, '^chunk_(\d+)_(final_)?(\d+)\.npz$')
), span AS (SELECT folder, min(counter) AS lo, max(counter) AS hi FROM c GROUP BY folder),
every AS (SELECT folder, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS missing_counter FROM span)
SELECT folder, missing_counter FROM every
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.folder = every.folder AND c.counter = every.missing_counter)
"""
