"""Stream jobs: results independent of micro-batch boundaries, and restarts that lose or repeat nothing."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from inkwell.streaming import stateful as ST

SCHEMA = (
    "sample_id bigint, source_id string, sent_at timestamp, received_at timestamp, "
    "height int, width int, pixels array<smallint>, label int"
)


def _rows(start, n, sources=("a", "b ", "B")):
    base = dt.datetime(2026, 3, 1)
    out = []
    for i in range(start, start + n):
        src = sources[i % len(sources)] if i % 5 else sources[0]  # "a" is the busiest sender
        t = base + dt.timedelta(seconds=i)
        label = None if i % 17 == 0 else i % 10
        out.append((i, src, t, t + dt.timedelta(seconds=1), 28, 28, [i % 256] * 784, label))
        if i % 11 == 0:  # an exact replay of the row
            out.append(out[-1])
    return out


def _land(spark, folder, part, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")


def _stream(spark, folder):
    return (
        spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _windows_by_batch(rows, n):
    ordered = sorted(rows, key=lambda r: (r[1], r[3], r[0]))
    pos, out = {}, []
    for r in ordered:
        k = pos.get(r[1], 0)
        out.append((r[0], r[1], k // n, k % n))
        pos[r[1]] = k + 1
    return sorted(out)


def test_count_windows_across_batches_and_a_restart(spark):
    src = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="windows-")
    first, second = _rows(0, 40), _rows(40, 35)
    _land(spark, src, 0, first[:30])
    _land(spark, src, 1, first[30:])

    def run():
        return ST.count_window_batches(_stream(spark, src), out, f"{out}/ck", n=7)

    run()
    _land(spark, src, 2, second)
    rows_dir = run()  # a restart from the checkpoint picks up only the new file
    got = sorted(
        (r["sample_id"], r["source_id"], r["chunk_no"], r["row_in_chunk"])
        for r in spark.read.parquet(rows_dir).collect()
    )
    assert got == _windows_by_batch(first + second, 7)


def test_earliest_per_id_matches_brute_force(monkeypatch):
    import random

    import pyarrow as pa

    monkeypatch.setattr(ST, "_REDUCE_EVERY", 7)  # force many partial and full reductions
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 40), rnd.randint(0, 1000), rnd.choice("abc"), rnd.randint(0, 5)) for _ in range(500)]
    rows += [(None, 3, "a", 1), (None, 4, "b", 1), (7, 0, "z", 0), (7, 0, "a", 0)]  # null ids, a tie in arrival
    table = pa.table(
        {
            "sample_id": pa.array([r[0] for r in rows], pa.int64()),
            "received_at": [r[1] for r in rows],
            "source_id": [r[2] for r in rows],
            "sent_at": [r[3] for r in rows],
        }
    )
    out = pa.Table.from_batches(list(ST._earliest_per_id(iter(table.to_batches(max_chunksize=5))))).to_pylist()
    want = {}
    for r in sorted((r for r in rows if r[0] is not None), key=lambda r: r):
        want.setdefault(r[0], r)
    kept = [tuple(r.values()) for r in out if r["sample_id"] is not None]
    assert sorted(kept) == sorted(want.values())
    assert sum(r["sample_id"] is None for r in out) == 2


def test_receiver_writes_full_windows_and_flushes_tails(spark):
    from inkwell.sources import chunks as C

    src = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="receiver-")
    rows = _rows(0, 40)
    _land(spark, src, 0, rows[:20])
    _land(spark, src, 1, rows[20:])
    ST.receive_to_chunk_files(_stream(spark, src), f"{out}/chunks", f"{out}/staging", f"{out}/ck", n=6)
    ST.flush_tails(spark, f"{out}/chunks", f"{out}/staging", 6)
    decoded = C.decode_chunks(C.landing_files(spark, f"{out}/chunks")).filter(F.col("error").isNull())
    per_file = decoded.groupBy("path").count().collect()
    per_source = {}
    for r in rows:
        per_source[r[1]] = per_source.get(r[1], 0) + 1
    assert sum(r["count"] for r in per_file) == len(rows)
    expected_files = sum(-(-c // 6) for c in per_source.values())
    assert len(per_file) == expected_files
    assert not [p for p in os.listdir(f"{out}/chunks") if p.endswith(".tmp")]


def test_receiver_cuts_2300_rows_into_1000_1000_300(spark):
    from inkwell.sources import chunks as C

    src = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="receiver-")
    base = dt.datetime(2026, 3, 1)
    rows = [(i, "only", base, base + dt.timedelta(seconds=i), 28, 28, [i % 256] * 784, i % 10) for i in range(2300)]
    for part, start in enumerate(range(0, 2300, 500)):
        _land(spark, src, part, rows[start : start + 500])
    ST.receive_to_chunk_files(_stream(spark, src), f"{out}/chunks", f"{out}/staging", f"{out}/ck", n=1000)
    ST.flush_tails(spark, f"{out}/chunks", f"{out}/staging", 1000)
    files = C.exported_chunk_summary(C.landing_files(spark, f"{out}/chunks")).collect()
    sizes = sorted((r["counter"], r["n_rows"], r["is_final"], r["first_sample_id"]) for r in files)
    assert sizes == [(0, 1000, False, 0), (1, 1000, False, 1000), (2, 300, True, 2000)]


def test_receiver_windows_spanning_many_batches_match_brute_force(spark):
    from inkwell.sources import chunks as C

    src = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="receiver-")
    base = dt.datetime(2026, 3, 1)
    # Sender "slow" sends one row in the first batch and the rest of its only window in
    # the last; "fast" fills several windows, some spread over three batches.
    plan = [[("fast", 3), ("slow", 1)], [("fast", 4)], [("fast", 1)], [("fast", 9), ("slow", 3)]]
    sid, batches = 0, []
    for part in plan:
        rows = []
        for source, count in part:
            for _ in range(count):
                t = base + dt.timedelta(seconds=sid)
                rows.append((sid, source, t, t, 28, 28, [sid % 256] * 784, sid % 10))
                sid += 1
        batches.append(rows)
    for part, rows in enumerate(batches):
        _land(spark, src, part, rows)
    ST.receive_to_chunk_files(_stream(spark, src), f"{out}/chunks", f"{out}/staging", f"{out}/ck", n=4)
    ST.flush_tails(spark, f"{out}/chunks", f"{out}/staging", 4)
    decoded = C.decode_chunks(C.landing_files(spark, f"{out}/chunks")).filter(F.col("error").isNull())
    files = {}
    for r in decoded.select("path", "row_in_file", "sample_id").collect():
        files.setdefault(r["path"], []).append((r["row_in_file"], r["sample_id"]))
    got = sorted(tuple(i for _, i in sorted(v)) for v in files.values())
    want = []
    for source in ("fast", "slow"):
        ids = [r[0] for rows in batches for r in rows if r[1] == source]
        want += [tuple(ids[i : i + 4]) for i in range(0, len(ids), 4)]
    assert got == sorted(want)


def test_receiver_resumes_after_a_flush_without_repeating_rows(spark):
    from inkwell.sources import chunks as C

    src = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="receiver-")
    base = dt.datetime(2026, 3, 1)
    # Made-up arrivals; two of the images are malformed on purpose.
    rows = [[i, "only", base, base + dt.timedelta(seconds=i), 28, 28, [i] * 784, i % 10] for i in range(9)]
    rows[1][6], rows[6][6] = None, [5] * 1024

    def receive(part, new):
        _land(spark, src, part, [tuple(r) for r in new])
        ST.receive_to_chunk_files(_stream(spark, src), f"{out}/chunks", f"{out}/staging", f"{out}/ck", n=6)
        ST.flush_tails(spark, f"{out}/chunks", f"{out}/staging", 6)
        back = C.decode_chunks(ST.receiver_files(spark, f"{out}/chunks")).collect()
        return sorted((r["sample_id"], r["label"], r["pixels"] and r["pixels"][0]) for r in back)

    want = [(r[0], r[7], None if r[0] in (1, 6) else r[0]) for r in rows]
    assert receive(0, rows[:2]) == want[:2]
    assert receive(1, rows[2:4]) == want[:4]  # the short chunk grows
    assert receive(2, rows[4:]) == want  # and gives way to a full one
