"""Parquet tables in which some files may be damaged."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.session import ship_package
from inkwell.sources.fs import file_system, literal, qualified


def parquet_files(spark: SparkSession, folder: str, deep: bool = False) -> DataFrame:
    """Every Parquet file under ``folder``: path, length, and why it cannot be read, if so.

    A task checks a file's two ends and that all column data its footer names lie inside of it.
    ``deep`` also decodes the data, which finds damage in the middle. An empty folder gives no rows.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(literal(folder))
    home = qualified(spark, folder)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        fs, base = file_system(home)
        root = home.removesuffix(base)

        def fault(path: str, length: int) -> str | None:
            try:
                with pq.ParquetFile(fs.open_input_file(path.removeprefix(root))) as f:
                    chunks = [f.metadata.row_group(g).column(c) for g in range(f.num_row_groups) for c in range(f.metadata.num_columns)]
                    if any((c.dictionary_page_offset or c.data_page_offset) + c.total_compressed_size > length for c in chunks):
                        return "data beyond the end"
                    for _ in f.iter_batches() if deep else ():
                        pass
            except (OSError, pa.ArrowException) as e:
                return str(e).splitlines()[0][:200] or type(e).__name__
            return None

        for batch in batches:
            faults = [fault(*f) for f in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(faults, pa.string())], ["path", "length", "fault"])

    return files.select("path", "length").mapInArrow(check, "path string, length long, fault string")


def read_sound_files(spark: SparkSession, folder: str, files: DataFrame, schema: str | None = None) -> DataFrame:
    """The rows of all files that ``files`` (from ``parquet_files``, saved) does not call damaged.

    No error is passed over: damage that the check did not see still stops the read. Partition
    columns are kept. Without any sound file the result is empty and needs a ``schema``.
    """
    # Spark's own plan holds the list of input files on the driver as well.
    paths = [literal(r.path) for r in files.where("fault is null").select("path").collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", folder).parquet(*paths)


def daily_file_report(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """For a table with one folder per ``day``: files, damaged files and rows read, also for wholly damaged days.

    The check of every file, with the fault of each damaged one, is written to ``target``.
    """
    parquet_files(spark, folder).write.parquet(target)
    files = spark.read.parquet(target)
    day = F.regexp_extract("path", r"/day=(\d{4}-\d{2}-\d{2})/", 1).cast("date").alias("day")
    landed = files.groupBy(day).agg(F.count("*").alias("n_files"), F.count("fault").alias("n_damaged"))
    rows = read_sound_files(spark, folder, files, "day date").groupBy(F.col("day").cast("date").alias("day")).agg(F.count("*").alias("n_rows"))
    return landed.join(rows, "day", "left").fillna(0, ["n_rows"])
