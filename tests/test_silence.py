"""Chunks per sender that close when full, after a silence or at the end, against a plain loop."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from inkwell.sources import chunks as C
from inkwell.streaming.silence import ROWS, SilenceReceiver

START = dt.datetime(2024, 3, 1)


def _arrivals():
    rng, rows, at = random.Random(5), [], START
    for i in range(400):
        at += dt.timedelta(seconds=rng.choice([0, 0, 1, 60, 600, 3000]))
        rows.append((rng.randrange(10**6), rng.choices(["a", "b", "c", "d"], [60, 30, 2, 1])[0], at, [i % 256] * 784, i % 10))
    gap = rows[-1][2]
    for s in (3600, 7201, 7201):  # exactly the allowed silence, then one second more
        rows.append((s, "e", gap + dt.timedelta(seconds=s), [7] * 784, 7))
    return rows


def _plain(rows, n):
    end, chunks, open_now, number = max(r[2] for r in rows), [], {}, {}

    def close(source, why):
        held = open_now.pop(source)
        chunks.append((source, number.get(source, 0), len(held), held[0], held[-1], why))
        number[source] = number.get(source, 0) + 1

    for _, source, at, *_ in sorted(rows, key=lambda r: (r[2], r[0])):
        if source in open_now and (at - open_now[source][-1]).total_seconds() > 3600:
            close(source, "silence")
        open_now.setdefault(source, []).append(at)
        if len(open_now[source]) == n:
            close(source, "full")
    for source in list(open_now):
        close(source, "silence" if (end - open_now[source][-1]).total_seconds() > 3600 else "end")
    return sorted(chunks)


@pytest.mark.parametrize("batches", [1, 4])
def test_chunks_do_not_depend_on_micro_batches(spark, tmp_path, batches):
    rows, n = _arrivals(), 12
    source, size = tmp_path / "in", -(-len(rows) // batches)
    receiver = SilenceReceiver(str(tmp_path / "out"), n)
    stream = lambda: spark.readStream.schema(ROWS).option("maxFilesPerTrigger", 1).parquet(str(source))
    for i in range(batches):
        part = spark.createDataFrame(rows[i * size : (i + 1) * size], ROWS).coalesce(1)
        part.write.mode("append").parquet(str(source))
        for path in source.glob("*.parquet"):  # file streams take older files first
            if os.path.getmtime(path) > 10**9:
                os.utime(path, (1000 + i, 1000 + i))
    found = sorted(tuple(r) for r in receiver.run(stream()).collect())
    assert found == _plain(rows, n) and {r[-1] for r in found} == {"full", "silence", "end"}
    # One file per chunk, also after a restart without news, with all its rows in order.
    assert sorted(tuple(r) for r in receiver.run(stream()).collect()) == found
    files = C.read_chunks(C.landing_files(spark, str(tmp_path / "out" / "chunks")))
    assert files.select("path").distinct().count() == len(found) and files.count() == len(rows)
    assert files.agg(F.sum(F.col("pixels")[0])).first()[0] == sum(r[3][0] for r in rows)
    if batches > 1:
        early = spark.read.parquet(str(tmp_path / "out" / "closed")).where(f"closed_by = 'silence' and batch_id < {2 * batches - 2}")
        assert early.count() > 0
