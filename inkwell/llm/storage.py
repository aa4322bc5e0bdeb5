"""Intermediate tables in the cluster's shared folder, and rows handed to Python key by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from inkwell.session import job_folder


def spare(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that every executor reaches and read it back.

    The copy cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    folder = job_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def workspace(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that saves tables like ``saved``; they are deleted when the block ends.

    Whatever outlives the block must have been written by then.
    """
    folder = job_folder(spark, name)
    made = 0

    def save(df: DataFrame) -> DataFrame:
        nonlocal made
        made += 1
        df.write.parquet(f"{folder}/{made}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{made}")

    try:
        yield save
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def by_key(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream of batches that is sorted by ``keys`` into one table per key.

    Only the rows of the current key and one batch are held. Keys must be non-null integers.
    """
    held: list[pa.Table] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [np.asarray(batch.column(k)) for k in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(int(c[start]) for c in columns)
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
            last = key
    if held:
        yield pa.concat_tables(held)


def summed(df: DataFrame, key: str, values: str) -> DataFrame:
    """Per ``key`` (BIGINT), the element-wise sum of the BIGINT arrays in ``values``, all of one length.

    Memory follows the keys of one partition, not the rows. Null keys are left out.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            offsets, flat = np.asarray(batch.column(1).offsets), np.asarray(batch.column(1).values)
            for k, a, b in zip(batch.column(0).to_pylist(), offsets[:-1], offsets[1:]):
                if k in sums:
                    sums[k] += flat[a:b]
                else:
                    sums[k] = flat[a:b].copy()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))], [key, values])

    rows = df.select(key, values).where(f"{key} is not null")
    return rows.repartition(key).mapInArrow(add, f"{key} long, {values} array<long>")
