"""Chunk files for every sender of a stream, also for a sender that falls silent with an unfinished chunk.

After every micro-batch a small table holds each sender's unfinished chunk: its number, rows and
times. A silence longer than allowed can only lie between two hours in which the sender sent
something, so gaps are found in sums per sender and hour, and no sender's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.operators.ordering import positions_in_group
from inkwell.session import job_folder
from inkwell.sources.fs import batch_ids, delete_own, exists
from inkwell.streaming.ingest import batch_path, read_batches, run_until_done
from inkwell.streaming.stateful import write_windows

STATE = "source_id string, chunk_no int, n_rows long, first_received_at timestamp, last_received_at timestamp, since long, clock timestamp"
ROWS = "sample_id long, source_id string, received_at timestamp, pixels array<smallint>, label int"
CHUNKS = "source_id string, chunk_no int, n_rows int, first_received_at timestamp, last_received_at timestamp, closed_by string"
KEY = ["source_id", "chunk_no"]


class SilenceReceiver:
    """Cuts each sender's rows into chunks of ``n`` rows and writes one file per chunk under ``folder``.

    A chunk also closes when ``silence`` seconds pass without a row of its sender, by the clock of the
    arrivals themselves. Rows come in order of ``received_at`` and have a ``source_id``. A micro-batch
    that runs again reads the same state and writes the same files and rows again in place.
    """

    def __init__(self, folder: str, n: int = 1000, silence: int = 3600) -> None:
        self.folder, self.n, self.silence = folder, n, silence

    def run(self, stream: DataFrame) -> DataFrame:
        """Take in all that is available, close what is open then, and return all chunks so far."""
        spark = stream.sparkSession
        writer = stream.writeStream.foreachBatch(lambda batch, number: self._take_in(batch, 2 * number))
        run_until_done(writer.option("checkpointLocation", f"{self.folder}/checkpoint"))
        # The end of the input counts as a step of its own after the last micro-batch, taken once.
        steps = batch_ids(spark, f"{self.folder}/state")
        if steps and steps[-1] % 2 == 0:
            self._take_in(spark.createDataFrame([], ROWS), steps[-1] + 1, ending=True)
        return read_batches(spark, f"{self.folder}/closed", CHUNKS)

    def _before(self, spark: SparkSession, step: int) -> DataFrame:
        earlier = [i for i in batch_ids(spark, f"{self.folder}/state") if i < step]
        return spark.read.schema(STATE).parquet(batch_path(f"{self.folder}/state", earlier[-1])) if earlier else spark.createDataFrame([], STATE)

    def _placed(self, rows: DataFrame, before: DataFrame, ranges: str) -> DataFrame:
        """``rows`` with ``chunk_no`` and ``row_in_chunk``, continuing the unfinished chunks of ``before``."""
        width = self.silence * 1_000_000
        hour = F.floor(F.unix_micros("received_at") / F.lit(width)).alias("hour")
        sums = [F.count("*").alias("n"), F.min("received_at").alias("lo"), F.max("received_at").alias("hi")]
        hours = rows.groupBy("source_id", hour).agg(*sums)
        unfinished = before.where("n_rows > 0").select("source_id", F.lit(-(2**62)).alias("hour"), F.col("n_rows").alias("n"), F.col("first_received_at").alias("lo"), F.col("last_received_at").alias("hi"))
        start = before.select("source_id", F.col("chunk_no").alias("start"))
        # One row per sender and hour.
        by_hour = Window.partitionBy("source_id").orderBy("hour")
        earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
        spell = Window.partitionBy("source_id", "spell")
        silent = F.coalesce(F.unix_micros("lo") - F.unix_micros(F.lag("hi").over(by_hour)) > width, F.lit(False))
        slots = (
            hours.unionByName(unfinished)
            .withColumn("silent", silent.cast("int"))
            .withColumn("spell", F.sum("silent").over(by_hour))
            .withColumn("ahead", F.coalesce(F.sum("n").over(earlier(spell.orderBy("hour"))), F.lit(0)))
            .withColumn("chunks", F.ceil(F.sum("n").over(spell) / self.n))
            .withColumn("numbered", F.sum(F.when(F.col("ahead") == 0, F.col("chunks")).otherwise(0)).over(by_hour) - F.col("chunks"))
            .withColumn("arrived", F.coalesce(F.sum(F.when(F.col("hour") > -(2**62), F.col("n")).otherwise(0)).over(earlier(by_hour)), F.lit(0)))
            .join(start, "source_id", "left")
            .select("source_id", "hour", (F.col("ahead") - F.col("arrived")).alias("shift"), (F.coalesce("start", F.lit(0)) + F.col("numbered")).alias("base"))
        )
        ordered = positions_in_group(rows, "source_id", ("received_at", "sample_id"), folder=ranges).withColumn("hour", hour)
        at = F.col("position") + F.col("shift")
        return ordered.join(slots, ["source_id", "hour"]).select(
            *rows.columns, (F.col("base") + F.floor(at / self.n)).cast("int").alias("chunk_no"), (at % self.n).cast("int").alias("row_in_chunk")
        )

    def _take_in(self, batch: DataFrame, step: int, ending: bool = False) -> None:
        spark = batch.sparkSession
        before = self._before(spark, step)
        # Not persisted: counting reads small columns only, and pictures take many times their size on disk in memory.
        rows = batch.select(*(c.split()[0] for c in ROWS.split(", ")))
        ranges = job_folder(spark, "ranges")
        placed = self._placed(rows, before, ranges).persist()
        try:
            clock = rows.select(F.max("received_at").alias("t")).union(before.select(F.max("clock"))).agg(F.max("t")).first()[0]
            if clock is None:
                return
            added = placed.groupBy(KEY).agg(
                F.count("*").alias("n_rows"), F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"), F.lit(step).cast("long").alias("since")
            )
            known = before.where("n_rows > 0").drop("clock")
            times = [F.min("first_received_at").alias("first_received_at"), F.max("last_received_at").alias("last_received_at"), F.min("since").alias("since")]
            chunks = added.unionByName(known).groupBy(KEY).agg(F.sum("n_rows").alias("n_rows"), *times)
            newest = F.max("chunk_no").over(Window.partitionBy("source_id"))
            quiet = F.unix_micros(F.lit(clock)) - F.unix_micros("last_received_at") > self.silence * 1_000_000
            closed = F.when(F.col("n_rows") == self.n, "full").when((F.col("chunk_no") < newest) | quiet, "silence").when(F.lit(ending), "end")
            chunks = chunks.select("*", newest.alias("newest"), closed.alias("closed_by")).persist()

            done = chunks.where("closed_by is not null")
            finished = placed.join(done.select(KEY), KEY, "left_semi")
            # The first rows of a chunk from an earlier micro-batch wait in the folder of that batch.
            oldest = done.where(F.col("since") < step).agg(F.min("since")).first()[0]
            if oldest is not None:
                staged = spark.read.schema(f"{ROWS}, chunk_no int, row_in_chunk int, batch_id long").parquet(f"{self.folder}/open")
                waiting = staged.where(F.col("batch_id").between(oldest, step - 1)).drop("batch_id")
                finished = finished.unionByName(waiting.join(done.select(KEY), KEY, "left_semi"))
            placed.join(done.select(KEY), KEY, "left_anti").write.mode("overwrite").parquet(batch_path(f"{self.folder}/open", step))
            write_windows(finished, f"{self.folder}/chunks", self.n)
            report = done.select("source_id", "chunk_no", F.col("n_rows").cast("int").alias("n_rows"), "first_received_at", "last_received_at", "closed_by")
            report.write.mode("overwrite").parquet(batch_path(f"{self.folder}/closed", step))

            is_open = F.col("closed_by").isNull()
            last = chunks.where("chunk_no = newest").select(
                "source_id",
                F.when(is_open, F.col("chunk_no")).otherwise(F.col("chunk_no") + 1).alias("chunk_no"),
                F.when(is_open, F.col("n_rows")).otherwise(0).alias("n_rows"),
                *(F.when(is_open, F.col(c)).alias(c) for c in ("first_received_at", "last_received_at", "since")),
            )
            idle = before.drop("clock").join(last.select("source_id"), "source_id", "left_anti")
            # Written last: a step that has its state is complete.
            last.unionByName(idle).withColumn("clock", F.lit(clock)).write.mode("overwrite").parquet(batch_path(f"{self.folder}/state", step))
            chunks.unpersist()
        finally:
            placed.unpersist()
            if exists(spark, ranges):
                delete_own(spark, ranges)
