"""Chunk files and IDX sets: round trips and every kind of damaged file."""

import gzip
import io
import os
import struct
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkwell.sources import chunks as C
from inkwell.sources import idx as X
from inkwell.sources.chunk_sink import write_chunk_files
from inkwell.sources.npz import decode_chunk, encode_chunk


def _npz(**arrays) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **arrays)
    return buf.getvalue()


def _images(n, side=28, seed=0):
    return np.random.default_rng(seed).integers(0, 256, size=(n, side, side), dtype=np.uint8)


def test_encode_decode_round_trip():
    img = _images(5)
    images, labels, ids, err = decode_chunk(encode_chunk(img, np.arange(5), np.arange(100, 105)))
    assert err is None
    np.testing.assert_array_equal(images, img)
    np.testing.assert_array_equal(labels, np.arange(5))
    np.testing.assert_array_equal(ids, np.arange(100, 105))


@pytest.mark.parametrize(
    "content, reason",
    [
        (b"", "empty"),
        (b"this is not a zip", "unreadable"),
        (_npz(images=_images(3))[:40], "unreadable"),
        (_npz(images=_images(3)), "missing_array"),
        (_npz(images=_images(3), labels=np.array([1, "x", None], dtype=object)), "pickled"),
        (_npz(images=_images(3).astype(np.int16), labels=np.arange(3)), "bad_shape"),
        (_npz(images=_images(3), labels=np.arange(6).reshape(3, 2)), "bad_shape"),
        (_npz(images=_images(3), labels=np.arange(2)), "length_mismatch"),
    ],
)
def test_damaged_chunks_are_rejected_with_a_reason(content, reason):
    assert decode_chunk(content)[3] == reason


def test_pickled_arrays_are_never_loaded(monkeypatch):
    import pickle

    monkeypatch.setattr(pickle, "loads", lambda *a, **k: (_ for _ in ()).throw(AssertionError("unpickled")))
    assert decode_chunk(_npz(images=_images(2), labels=np.array([1, None], dtype=object)))[3] == "pickled"


def test_scan_of_a_landing_folder(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    good = encode_chunk(_images(4), np.array([1.9, -0.5, 3.0, 10.0]))
    files = {
        "chunk_0000_100.npz": good,
        "chunk_0001_101.npz": b"junk",
        "chunk_0002_final_102.npz": encode_chunk(_images(2, 32), np.array([7, 8])),
        "chunk_0004_104.npz": b"",
        "notes.txt": b"made-up note for the test",
        "chunk_0005_105.NPZ": good,
    }
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    listed = C.landing_files(spark, folder)
    rows = C.read_chunks(listed).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r["path"]), []).append(r)
    assert sorted(by_file) == ["chunk_0000_100.npz", "chunk_0002_final_102.npz"]
    assert [r["label"] for r in sorted(by_file["chunk_0000_100.npz"], key=lambda r: r["row_in_file"])] == [1, 0, 3, 10]
    assert {(r["height"], r["width"]) for r in by_file["chunk_0002_final_102.npz"]} == {(32, 32)}
    rejects = {os.path.basename(r["path"]): r["error"] for r in C.chunk_rejects(listed).collect()}
    # Spark's file listing skips zero-byte files; the table form of the landing folder keeps them.
    assert rejects == {"chunk_0001_101.npz": "unreadable"}
    table = spark.createDataFrame(
        [(f"file:/x/{n}", d) for n, d in files.items()], "path string, content binary"
    ).withColumn("length", F.length("content"))
    rejects = {os.path.basename(r["path"]): r["error"] for r in C.chunk_rejects(table).collect()}
    assert rejects == {"chunk_0001_101.npz": "unreadable", "chunk_0004_104.npz": "empty"}
    inventory = {os.path.basename(r["path"]): r for r in C.chunk_inventory(table).collect()}
    assert inventory["chunk_0002_final_102.npz"]["is_final"] and inventory["chunk_0002_final_102.npz"]["counter"] == 2
    assert inventory["chunk_0000_100.npz"]["n_rows"] == 4 and inventory["chunk_0000_100.npz"]["error"] is None
    gaps = [(r["missing_counter"]) for r in C.chunk_counter_gaps(table).collect()]
    assert gaps == [3]


def test_odd_counters_neither_stop_nor_hide_gaps(spark):
    names = ["chunk_0001_1.npz", "chunk_0003_1.npz", "chunk_0003_final_2.npz", "chunk_200000_1.npz", "chunk_99999999999_1.npz", "chunk_5_99999999999999999999.npz"]
    files = spark.createDataFrame([(f"file:/x/{n}",) for n in names] + [("file:/y/chunk_2147483647_1.npz",)], "path string").selectExpr("*", "0L as length", "cast(null as binary) as content")
    missing = [r.missing_counter for r in C.chunk_counter_gaps(files).collect()]
    assert sorted(missing) == [i for i in range(2, 200_000) if i not in (3, 5)]
    assert C.chunk_inventory(files).where("counter is null").count() == 1


def test_missing_landing_folder_reads_as_empty(spark):
    assert C.read_chunks(C.landing_files(spark, "/tmp/inkwell-no-such-folder-for-tests")).count() == 0


def test_npz_export_reads_back(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="export-"), "chunks")
    rows = spark.createDataFrame(
        [(i // 3, i % 3, 500 + i, [i % 256] * 784, i % 10) for i in range(7)],
        "chunk_no int, pos int, sample_id bigint, pixels array<smallint>, label int",
    )
    write_chunk_files(rows, target, full_size=3)
    summary = {r["counter"]: r for r in C.exported_chunk_summary(C.landing_files(spark, target)).collect()}
    assert [summary[c]["n_rows"] for c in range(3)] == [3, 3, 1]
    assert [summary[c]["is_final"] for c in range(3)] == [False, False, True]
    assert summary[2]["first_sample_id"] == 506
    assert sum(r["label_sum"] for r in summary.values()) == sum(i % 10 for i in range(7))
    assert len(os.listdir(target)) == 3 and os.listdir(os.path.dirname(target)) == ["chunks"]
    with pytest.raises(FileExistsError):
        write_chunk_files(rows, target)


def test_a_failed_export_leaves_no_chunk(spark):
    parent = tempfile.mkdtemp(prefix="export-")
    rows = spark.range(40, numPartitions=4).selectExpr("id div 10 as chunk_no", "id % 10 as pos", "id as sample_id", "array_repeat(0, 784) as pixels", "if(id = 35, raise_error('made-up failure'), 1) as label")
    with pytest.raises(Exception, match="made-up failure"):
        write_chunk_files(rows, f"{parent}/chunks")
    assert os.listdir(parent) == []
    write_chunk_files(rows.limit(0), f"{parent}/none")
    assert os.listdir(f"{parent}/none") == []


def _idx_images(n, r=4, c=3, declared=None, magic=2051):
    body = np.arange(n * r * c, dtype=np.uint8).tobytes()
    return struct.pack(">iiii", magic, declared if declared is not None else n, r, c) + body


def _idx_labels(n, declared=None, magic=2049):
    return struct.pack(">ii", magic, declared if declared is not None else n) + bytes(range(n))


def test_idx_sets(spark):
    files = [
        ("file:/d/a-images-idx3-ubyte", _idx_images(5)),
        ("file:/d/a-labels-idx1-ubyte", _idx_labels(5)),
        ("file:/d/b-images-idx3-ubyte.gz", gzip.compress(_idx_images(3))),
        ("file:/d/b-labels-idx1-ubyte.gz", gzip.compress(_idx_labels(3))),
        ("file:/d/c-images-idx3-ubyte", _idx_images(4)[:-13]),
        ("file:/d/c-labels-idx1-ubyte", _idx_labels(4)),
        ("file:/d/d-images-idx3-ubyte", _idx_images(4)),
        ("file:/d/d-labels-idx1-ubyte", _idx_labels(4, declared=1)[:9]),
        ("file:/d/orphan-labels-idx1-ubyte", _idx_labels(2, magic=2051)),
        ("file:/d/tiny-labels-idx1-ubyte", b"\x00\x00"),
        ("file:/d/half-labels-idx1-ubyte", struct.pack(">i", 2049) + b"\x00"),
    ]
    df = spark.createDataFrame(files, "path string, content binary")
    checks = {r["path"].split("/")[-1]: r for r in X.idx_file_check(df).collect()}
    assert checks["a-images-idx3-ubyte"]["ok"] and checks["b-labels-idx1-ubyte.gz"]["ok"]
    assert checks["b-images-idx3-ubyte.gz"]["gz"] and checks["b-images-idx3-ubyte.gz"]["declared_count"] == 3
    assert checks["c-images-idx3-ubyte"]["complete_records"] == 2 and not checks["c-labels-idx1-ubyte"]["ok"]
    assert not checks["d-images-idx3-ubyte"]["ok"]
    assert checks["orphan-labels-idx1-ubyte"]["magic"] == 2051 and not checks["orphan-labels-idx1-ubyte"]["ok"]
    assert checks["tiny-labels-idx1-ubyte"]["magic"] is None
    assert checks["half-labels-idx1-ubyte"]["magic"] is None and checks["half-labels-idx1-ubyte"]["declared_count"] is None
    assert checks["tiny-labels-idx1-ubyte"]["complete_records"] == 0 and not checks["tiny-labels-idx1-ubyte"]["ok"]
    rows = X.read_idx_images(df, records_per_slice=2).collect()
    sets = sorted({r["set"] for r in rows})
    assert sets == ["file:/d/a", "file:/d/b"]
    a = sorted((r for r in rows if r["set"] == "file:/d/a"), key=lambda r: r["record"])
    assert [r["record"] for r in a] == [0, 1, 2, 3, 4]
    assert a[1]["pixels"] == list(range(12, 24)) and a[4]["label"] == 4
    assert (a[0]["height"], a[0]["width"]) == (4, 3)


def test_idx_files_are_read_by_record_ranges(spark):
    folder = tempfile.mkdtemp(prefix="idx-")
    files = {
        "a-images-idx3-ubyte": _idx_images(50), "a-labels-idx1-ubyte": _idx_labels(50),
        "b-images-idx3-ubyte.gz": gzip.compress(_idx_images(3)), "b-labels-idx1-ubyte": _idx_labels(3),
        "c-images-idx3-ubyte": _idx_images(4)[:-13], "c-labels-idx1-ubyte": _idx_labels(4),
        "d-images-idx3-ubyte": _idx_images(4), "d-labels-idx1-ubyte": _idx_labels(3),
        "e-images-idx3-ubyte.gz": gzip.compress(_idx_images(9))[:-20], "e-labels-idx1-ubyte": _idx_labels(9),
        "f-images-idx3-ubyte": _idx_images(4, magic=7), "f-labels-idx1-ubyte": _idx_labels(4),
        "f-images-idx3-ubyte.gz": gzip.compress(_idx_images(4)), "g-images-idx3-ubyte": b"", "note.txt": b"made-up note",
        "h-images-idx3-ubyte": _idx_images(0), "h-labels-idx1-ubyte": _idx_labels(0),
    }
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    found = X.read_idx_folder(spark, folder, records_per_task=7)
    assert found.rdd.getNumPartitions() == 8 + 1 + 1 + 1  # a, b, e and f
    rows = found.collect()
    table = X.read_idx_images(X.idx_folder(spark, folder), records_per_slice=3).collect()
    assert sorted(rows) == sorted(table) and len(rows) == 50 + 3 + 4
    assert {os.path.basename(r["set"]) for r in rows} == {"a", "b", "f"}
