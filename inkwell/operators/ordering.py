"""Order-based operators without a global sort: prefixes, ranks, batches and shards.

A window with no partition key, or a large ``limit``, runs in one task. Ranks here are
computed instead by range-partitioning the rows, counting each range, and adding the
range's offset to a rank taken inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.operators.samples import drop_invalid_samples
from inkwell.session import job_folder


def in_ranges(rows: DataFrame, order: tuple[str, ...], n: int | None = None, folder: str | None = None) -> DataFrame:
    """``rows`` cut into consecutive ranges of ``order``, with the range's number as ``_bucket``.

    Spark draws the bounds from a sample of the rows, so a value that many rows hold gets
    ranges in proportion. The result is written once, to ``folder`` or a new one: counting
    and ranking then see the same ranges, also after an executor is lost.
    """
    spark = rows.sparkSession
    folder = folder or job_folder(spark, "ranges")
    split = rows.repartitionByRange(*([n] if n else []), *order).withColumn("_bucket", F.spark_partition_id())
    split.write.parquet(folder)
    return spark.read.schema(split.schema).parquet(folder)


def dense_ordinal(keys: DataFrame, key: str, n_buckets: int | None = None, name: str = "rank") -> DataFrame:
    """0-based rank of each distinct ``key`` value in ascending order.

    ``keys`` may repeat a value; each distinct value gets one row. Every range of values
    is ranked by its own task.
    """
    distinct = in_ranges(keys.select(key).filter(F.col(key).isNotNull()).distinct(), (key,), n_buckets)
    counts = distinct.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per shuffle partition, small enough for one window and a broadcast.
    before = F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_bucket", F.coalesce(before, F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    return (
        distinct.withColumn("_local", local)
        .join(F.broadcast(offsets), "_bucket")
        .select(key, (F.col("_offset") + F.col("_local")).cast("bigint").alias(name))
    )


def assign_batches(samples: DataFrame, batch_size: int = 500, n_buckets: int | None = None) -> DataFrame:
    """Distinct sample ids in ascending order cut into consecutive batches of ``batch_size``."""
    ranked = dense_ordinal(samples.select("sample_id"), "sample_id", n_buckets, "k")
    return ranked.select(
        "sample_id",
        F.floor(F.col("k") / batch_size).cast("bigint").alias("batch_no"),
        F.pmod(F.col("k"), F.lit(batch_size)).cast("int").alias("position"),
    )


def assign_shards(samples: DataFrame, k: int = 12, n_buckets: int | None = None) -> DataFrame:
    """Valid distinct samples dealt out in order of their ids to shards 0..K-1.

    The shards' sizes differ by one at most, whatever the ids are. A sample's shard depends
    on K and the set of valid ids, not on the order or number of rows.
    """
    ranked = dense_ordinal(drop_invalid_samples(samples), "sample_id", n_buckets, "k")
    return ranked.select("sample_id", F.pmod("k", F.lit(k)).cast("int").alias("shard"))


def shard_sizes(rows: DataFrame, k: int, shard_col: str = "shard") -> DataFrame:
    """Rows per shard 0..K-1, empty shards included, with the overall total in every row."""
    spark = rows.sparkSession
    counts = rows.groupBy(shard_col).agg(F.count(F.lit(1)).alias("n_rows"))
    all_shards = spark.range(k).select(F.col("id").cast("int").alias(shard_col))
    # At most K rows on each side.
    joined = all_shards.join(counts, shard_col, "left").fillna(0, subset=["n_rows"])
    # K rows: the total is a window over one tiny partition.
    return joined.select(
        F.col(shard_col).alias("shard"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_rows").over(Window.partitionBy()).cast("bigint").alias("total_rows"),
    )


def _smallest_distinct(iterator, key: str, n: int):
    import numpy as np
    import pyarrow as pa

    best = np.empty(0, dtype=np.int64)
    for batch in iterator:
        col = batch.column(batch.schema.get_field_index(key))
        vals = col.drop_null().to_numpy(zero_copy_only=False).astype(np.int64)
        best = np.unique(np.concatenate([best, vals]))[:n]
    yield pa.RecordBatch.from_arrays([pa.array(best, pa.int64())], names=[key])


def nth_smallest_distinct(df: DataFrame, key: str, n: int):
    """The n-th smallest distinct value of a BIGINT column, or its largest if fewer exist.

    Each task keeps only its n smallest distinct values before anything is shuffled.
    """
    schema = T.StructType([T.StructField(key, T.LongType())])
    pre = df.select(key).mapInArrow(lambda it: _smallest_distinct(it, key, n), schema)
    top = pre.distinct().orderBy(key).limit(n)
    row = top.agg(F.max(key).alias("m")).collect()[0]
    return row["m"]


def take_samples(samples: DataFrame, n: int = 20_000) -> DataFrame:
    """The first ``n`` samples by ascending sample_id, each as its earliest-received row."""
    threshold = nth_smallest_distinct(samples, "sample_id", n)
    cols = ["sample_id", "label", "height", "width", "pixels"]
    if threshold is None:
        return samples.select(*cols).limit(0)
    head = samples.filter(F.col("sample_id") <= F.lit(threshold))
    earliest = F.min_by(F.struct("label", "height", "width", "pixels"), F.col("received_at"))
    return head.groupBy("sample_id").agg(earliest.alias("s")).select(
        "sample_id", "s.label", "s.height", "s.width", "s.pixels"
    )


def positions_in_group(
    rows: DataFrame,
    key: str,
    order: tuple[str, ...],
    start: DataFrame | None = None,
    n_buckets: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """``rows`` with ``position``: the 0-based place of each row in its ``key`` group, sorted by ``order``.

    Rows are cut into ranges of (key, order), so a group holding a third of all rows is
    ranked by a third of the tasks. A range's offset is the running total of its group's
    earlier ranges. ``start`` (``key``, ``seen``) shifts each group's positions, to
    continue a count. ``folder`` names where the ranges are written (see ``in_ranges``).
    """
    ranged = in_ranges(rows, (key, *order), n_buckets, folder)
    counts = ranged.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    if start is not None:
        offsets = offsets.join(start.select(key, "seen"), key, "left").select(
            key, "_bucket", (F.col("_offset") + F.coalesce("seen", F.lit(0))).alias("_offset")
        )
    local = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order)) - 1
    return (
        ranged.withColumn("_local", local)
        .join(offsets, [key, "_bucket"])
        .withColumn("position", (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )


def shard_balance(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of each run's shards ``sample_id mod n_shards``, empty ones included, and their spread.

    The rows are read once: each is counted under every shard count that some run has.
    """
    runs = runs.filter("n_shards >= 1").select("run_id", "n_shards").distinct()
    settings = runs.select("n_shards").distinct()
    ks = F.array(*[F.lit(r[0]) for r in settings.collect()]).cast("array<int>")
    counts = (
        rows.select("sample_id", F.explode(ks).alias("n_shards"))
        .groupBy("n_shards", F.pmod("sample_id", "n_shards").cast("int").alias("shard"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    every = settings.select("n_shards", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)).alias("shard"))
    one = Window.partitionBy("n_shards")
    sizes = every.join(counts, ["n_shards", "shard"], "left").fillna(0, subset=["n_rows"]).select(
        "*", F.min("n_rows").over(one).alias("smallest"), F.max("n_rows").over(one).alias("largest")
    )
    return runs.join(sizes, "n_shards").select(
        "run_id", "shard", "n_rows", "smallest", "largest", (F.col("largest") - F.col("smallest")).alias("spread")
    )


def count_windows(
    rows: DataFrame, n: int, key: str = "source_id", order: tuple[str, ...] = ("received_at", "sample_id"),
    start: DataFrame | None = None, folder: str | None = None,
) -> DataFrame:
    """``rows`` with ``chunk_no`` and ``row_in_chunk``: consecutive windows of ``n`` per key, in order."""
    placed = positions_in_group(rows, key, order, start, folder=folder)
    return placed.withColumn("chunk_no", (F.col("position") / n).cast("int")).withColumn(
        "row_in_chunk", (F.col("position") % n).cast("int")
    ).drop("position")
