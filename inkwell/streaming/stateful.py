"""Stateful stream operators: per-sender count windows, exactly-once delivery, live counters.

Count windows keep one counter per sender in a small table written under each
micro-batch's id, and rank a batch's rows with JVM window functions over
(sender, arrival range), so a sender with a third of the rows is still split over many
tasks. Exactly-once delivery keeps the delivered ids in Spark's deduplication state
and live counters in its aggregation state, both checkpointed, so a restart resumes
them instead of starting over.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.pixels import reject_reason
from inkwell.operators import ordering as O
from inkwell.session import job_folder
from inkwell.sources import chunks as C
from inkwell.sources.fs import batch_ids, delete_own, exists, qualified
from inkwell.streaming.ingest import batch_path, run_until_done

WINDOW = 1000


def count_window_batches(stream: DataFrame, out: str, checkpoint: str, n: int = WINDOW, key: str = "source_id") -> str:
    """Tag every arriving row with its per-``key`` window of ``n`` and position, batch by batch.

    Rows leave in the micro-batch that brought them; nothing waits for a window to
    fill. Each micro-batch continues every key's count from the counters its
    predecessor wrote under its batch id, ranks its own rows in order (splitting a
    hot key over many tasks), and writes its rows and counters under its own batch id,
    so a replayed batch rewrites the same output. Returns the folder of tagged rows.
    """
    counters, rows_dir = f"{out}/_counters", f"{out}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _counters_before(spark, counters, batch_id, key)
        # The ranking reads the batch three times; keep it rather than recompute it.
        kept = batch.persist()
        ranges = job_folder(spark, "ranges")
        try:
            O.count_windows(kept, n, key, start=before, folder=ranges).write.mode("overwrite").parquet(batch_path(rows_dir, batch_id))
        finally:
            kept.unpersist()
            delete_own(spark, ranges)
        _write_counters_after(spark, before, batch_path(rows_dir, batch_id), batch_path(counters, batch_id), key, batch_id, n)

    run_until_done(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))
    return rows_dir


_ORDER = [("sample_id", "ascending"), ("received_at", "ascending"), ("source_id", "ascending"), ("sent_at", "ascending")]
_REDUCE_EVERY = 65_536


def _keep_earliest(batches: list):
    """One Arrow table holding each sample_id's earliest row among ``batches``."""
    import pyarrow as pa
    import pyarrow.compute as pc

    table = pa.Table.from_batches(batches)
    order = pc.sort_indices(table.select([k for k, _ in _ORDER]), sort_keys=_ORDER)
    ids = table.column("sample_id").take(order).to_numpy(zero_copy_only=False)
    first = np.ones(len(ids), dtype=bool)
    first[1:] = ids[1:] != ids[:-1]
    # Only the kept rows, pixels included, are copied.
    return table.take(order.to_numpy()[first])


def _earliest_per_id(iterator):
    """Keep each sample_id's earliest row within one partition.

    Every ``_REDUCE_EVERY`` new rows are reduced on their own; everything held is
    reduced again once it has doubled since the last full reduction. Memory so follows
    the partition's distinct ids rather than its copies, at O(n log n) work in all.
    Ties in arrival time go to the smaller source_id, then the earlier sent_at.
    """
    held, fresh, n_fresh, n_held, n_after_full = [], [], 0, 0, 0
    for batch in iterator:
        if not batch.num_rows:
            continue
        fresh.append(batch)
        n_fresh += batch.num_rows
        if n_fresh >= _REDUCE_EVERY:
            part = _keep_earliest(fresh)
            held.extend(part.to_batches())
            n_held += part.num_rows
            fresh, n_fresh = [], 0
            if n_held > max(2 * n_after_full, _REDUCE_EVERY):
                full = _keep_earliest(held)
                held, n_held, n_after_full = full.to_batches(), full.num_rows, full.num_rows
    if held or fresh:
        yield from _keep_earliest(held + fresh).to_batches()


def _drop_nearby_copies(iterator):
    """Keep each sample_id's earliest row among every ``_REDUCE_EVERY`` rows, and hold no more than those."""
    fresh, n = [], 0
    for batch in iterator:
        fresh.append(batch)
        n += batch.num_rows
        if n >= _REDUCE_EVERY:
            yield from _keep_earliest(fresh).to_batches()
            fresh, n = [], 0
    if n:
        yield from _keep_earliest(fresh).to_batches()


def first_arrivals(stream: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each sample_id once: its earliest row of the first micro-batch that holds it.

    Tasks first drop later copies among the rows they read together, so few copies of
    a sample replayed many times cross the shuffle. Copies then meet in one partition by id, where the same vectorised pass keeps the earliest;
    Spark's deduplication state, which stores only the keys, finally drops ids delivered
    by earlier micro-batches, however late a copy arrives.
    """
    n = partitions or int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = stream.mapInArrow(_drop_nearby_copies, stream.schema)
    earliest = local.repartition(n, "sample_id").mapInArrow(_earliest_per_id, stream.schema)
    return earliest.dropDuplicates(["sample_id"])


def source_counters(stream: DataFrame) -> DataFrame:
    """Running per-sender counts of rows, valid and invalid rows, and the latest arrival."""
    valid = reject_reason().isNull().cast("long")
    return stream.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(valid).alias("n_valid"),
        (F.count(F.lit(1)) - F.sum(valid)).alias("n_invalid"),
        F.max("received_at").alias("last_received_at"),
    )


def write_counters(counters: DataFrame, target: str, checkpoint: str) -> None:
    """Replace the output table with the full counter state after every micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    run_until_done(counters.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint))


def sender_folder(source: F.Column) -> F.Column:
    """A short folder name for a sender, safe in any file system: a 64-bit hash of its name."""
    return F.concat(F.lit("src-"), F.lpad(F.hex(F.xxhash64(source)), 16, "0"))


def _latest_counters(spark, counters: str, below: int | None = None, key: str = "source_id") -> DataFrame:
    """Per-key counters written by the newest micro-batch below ``below`` (all when None).

    One row per key: ``seen``, the rows counted so far, and ``open_since``, the batch in
    which the key's unfinished window began (null when its last window is full).
    """
    empty = spark.createDataFrame([], f"{key} string, seen bigint, open_since bigint")
    ids = [i for i in batch_ids(spark, counters) if below is None or i < below]
    if not ids:
        return empty
    return spark.read.parquet(batch_path(counters, ids[-1])).select(key, "seen", "open_since")


def _counters_before(spark, counters: str, batch_id: int, key: str = "source_id") -> DataFrame:
    """Per-key counters after the newest micro-batch before ``batch_id``."""
    return _latest_counters(spark, counters, batch_id, key)


def _write_counters_after(
    spark, before: DataFrame, staged_path: str, target: str, key: str = "source_id", batch_id: int = 0, n: int = WINDOW
) -> None:
    counts = spark.read.parquet(staged_path).groupBy(key).agg(F.count(F.lit(1)).alias("added"))
    _write_counters(before, counts, target, key, batch_id, n)


def _write_counters(before: DataFrame, counts: DataFrame, target: str, key: str, batch_id: int, n: int) -> None:
    """Write the counters after a micro-batch from those before it and its rows per key (``added``)."""
    was = F.coalesce("seen", F.lit(0))
    now = was + F.coalesce("added", F.lit(0))
    # A window opened in this batch when rows arrived and either the last one had
    # filled or the count crossed into a new window.
    opened = (F.col("added") > 0) & ((was % n == 0) | (F.floor(was / n) != F.floor(now / n)))
    open_since = (
        F.when(now % n == 0, F.lit(None)).when(opened, F.lit(batch_id)).otherwise(F.col("open_since")).cast("bigint")
    )
    before.join(counts, key, "full_outer").select(
        key, now.cast("bigint").alias("seen"), open_since.alias("open_since")
    ).write.mode("overwrite").parquet(target)


def receive_to_chunk_files(stream: DataFrame, target: str, staging: str, checkpoint: str, n: int = WINDOW) -> None:
    """Cut each sender's rows into windows of ``n`` and write one chunk file per window.

    Each micro-batch continues every sender's count from the counters table written by
    the batch before it, writes its counters under its batch id, numbers its own rows
    per sender in arrival order and writes every window whose last position it
    reached. Only rows of windows still open are staged, so a row is written once more
    only when its window spans micro-batches. ``flush_tails`` writes the short last
    window of each sender when input ends. A replayed micro-batch reads the same
    counters and rewrites the same staged rows, counters and file names.
    """
    counters = f"{staging}/_counters"
    rows_dir = f"{staging}/rows"
    cols = ["sample_id", "source_id", "received_at", "pixels", "label", "chunk_no", "row_in_chunk"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        from pyspark import StorageLevel

        spark = batch.sparkSession
        before = _counters_before(spark, counters, batch_id)
        # Not persisted: counting reads small columns only, and pictures take many times their size on disk in memory.
        rows = batch.select("sample_id", "source_id", "received_at", "pixels", "label")
        tagged, ranges = None, job_folder(spark, "ranges")
        try:
            added = rows.groupBy("source_id").agg(F.count(F.lit(1)).alias("added"))
            _write_counters(before, added, batch_path(counters, batch_id), "source_id", batch_id, n)
            after = spark.read.parquet(batch_path(counters, batch_id)).select("source_id", F.col("seen").alias("_seen"))
            done = (F.col("chunk_no") + 1) * n <= F.col("_seen")
            tagged = (
                O.count_windows(rows, n, start=before, folder=ranges)
                .join(after, "source_id")
                .withColumn("_done", done)
                .drop("_seen")
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            # Rows of windows still open wait in staging for the batches that fill them.
            tagged.filter(~F.col("_done")).select(*cols).write.mode("overwrite").parquet(batch_path(rows_dir, batch_id))
            finished = tagged.filter(F.col("_done")).select(*cols)
            # A window open before this batch and full now has its first rows staged,
            # from the batch it began in; only batches from the oldest such start are read.
            carried = (
                before.filter(F.col("open_since").isNotNull())
                .select("source_id", F.floor(F.col("seen") / n).cast("int").alias("chunk_no"), "open_since")
                .join(after, "source_id")
                .filter(done)
            )
            oldest = carried.agg(F.min("open_since")).collect()[0][0]
            if oldest is not None:
                head = (
                    _staged_rows(spark, rows_dir)
                    .filter(F.col("batch_id").between(int(oldest), batch_id - 1))
                    .join(carried.select("source_id", "chunk_no"), ["source_id", "chunk_no"], "left_semi")
                )
                finished = finished.unionByName(head.select(*cols))
            write_windows(finished, target, n)
        finally:
            if tagged is not None:
                tagged.unpersist()
            delete_own(spark, ranges)

    run_until_done(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))


STAGED_SCHEMA = (
    "sample_id bigint, source_id string, received_at timestamp, pixels array<smallint>, label int, "
    "chunk_no int, row_in_chunk int, batch_id bigint"
)


def _staged_rows(spark, rows_dir: str) -> DataFrame:
    """Staged rows of open windows from every micro-batch, with the batch as a folder column.

    The schema is given, so a staging folder whose batches all closed their windows
    (and so hold no files) still reads as empty.
    """
    return spark.read.schema(STAGED_SCHEMA).parquet(rows_dir)


def write_windows(rows: DataFrame, target: str, n: int) -> None:
    """Write each (sender, window) as a chunk file under a folder named for the sender."""
    keyed = rows.select(
        F.concat_ws("/", F.lit(qualified(rows.sparkSession, target)), sender_folder(F.col("source_id"))).alias("folder"),
        "chunk_no",
        F.col("row_in_chunk").alias("pos"),
        "sample_id",
        F.coalesce("pixels", F.array().cast("array<smallint>")).alias("pixels"),
        F.coalesce("label", F.lit(-1)).alias("label"),
    )
    C.write_npz_chunks_by_folder(keyed, n, seconds=0).count()


def receiver_files(spark, target: str) -> DataFrame:
    """The receiver's chunk files as they stand.

    When more rows arrive after a flush, a window that was flushed short may fill up. Its
    full chunk then replaces the short one, which stays in the folder but is left out here.
    """
    files = C.landing_files(spark, target)
    tail = F.col("path").contains("_final_")
    full = files.filter(~tail).select(F.col("path").alias("_full"))
    return files.join(full, F.when(tail, F.regexp_replace("path", r"_final_(\d+\.npz)$", "_$1")) == F.col("_full"), "left_anti")


def receiver_senders(spark, staging: str) -> DataFrame:
    """Every sender the receiver has counted, with its rows so far, from the newest counters."""
    return _latest_counters(spark, f"{staging}/_counters").select("source_id", "seen")


def flush_tails(spark, target: str, staging: str, n: int) -> None:
    """At end of input, write every sender's last window that never filled."""
    if not exists(spark, f"{staging}/rows"):
        return
    # The unfinished windows are known from the newest counters: the window after the
    # last full one of every sender whose count is not a multiple of n.
    open_now = _latest_counters(spark, f"{staging}/_counters").filter(F.col("open_since").isNotNull())
    tails = open_now.select("source_id", F.floor(F.col("seen") / n).cast("int").alias("chunk_no"), "open_since")
    oldest = tails.agg(F.min("open_since")).collect()[0][0]
    if oldest is None:
        return
    staged = _staged_rows(spark, f"{staging}/rows").filter(F.col("batch_id") >= int(oldest))
    write_windows(staged.join(tails.select("source_id", "chunk_no"), ["source_id", "chunk_no"], "left_semi"), target, n)
