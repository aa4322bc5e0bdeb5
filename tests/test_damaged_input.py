"""Tables stored as folders, and input that must neither stop a job nor pass as sound. All of it is made up."""

import numpy as np
from pyspark.sql import functions as F

from inkwell.operators.samples import drop_invalid_samples
from inkwell.sources import chunks, idx
from inkwell.sources.npz import encode_chunk


def _files(spark, rows):
    return spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in rows], "path string, modification_time timestamp, length bigint, content binary")


def test_labels_that_are_no_classes_do_not_become_some(spark):
    def chunk(labels):
        import io

        out = io.BytesIO()
        np.savez(out, images=np.zeros((len(labels), 28, 28), np.uint8), labels=labels)
        return out.getvalue()

    files = _files(spark, [("a/chunk_1.npz", chunk(np.array([np.nan, 3.0, np.inf]))), ("a/chunk_2.npz", chunk(np.array([2**32 + 3, 4])))])
    assert [r.label for r in chunks.read_chunks(files).orderBy("path", "row_in_file").collect()] == [None, 3, None, None, 4]


def test_stand_ins_for_malformed_images_have_no_pixels(spark):
    content = encode_chunk(np.zeros((2, 28, 28)), np.array([1, 2]), shape_ok=np.array([True, False]))
    rows = chunks.read_chunks(_files(spark, [("a/chunk_1.npz", content)])).orderBy("row_in_file").collect()
    assert [r.pixels is None for r in rows] == [False, True] and [r.label for r in rows] == [1, 2]


def test_images_without_area_do_not_stop_the_scan(spark):
    import io

    out = io.BytesIO()
    np.savez(out, images=np.zeros((3, 0, 28), np.uint8), labels=np.zeros(3, np.int64))
    rows = chunks.read_chunks(_files(spark, [("a/chunk_1.npz", out.getvalue())])).collect()
    assert [list(r.pixels) for r in rows] == [[], [], []]


def test_a_huge_declared_shape_is_a_mismatch(spark):
    row = spark.range(1).select(F.lit(1).alias("label"), F.lit(50_000).alias("height"), F.lit(50_000).alias("width"), F.array(F.lit(0).cast("smallint")).alias("pixels"))
    assert drop_invalid_samples(row).count() == 0


def test_a_set_present_plain_and_packed_counts_once(spark):
    import gzip

    images = b"".join(int(x).to_bytes(4, "big") for x in (2051, 2, 1, 2)) + bytes([1, 2, 3, 4])
    labels = b"".join(int(x).to_bytes(4, "big") for x in (2049, 2)) + bytes([7, 8])
    names = {"s-images-idx3-ubyte": images, "s-labels-idx1-ubyte": labels}
    files = _files(spark, [*names.items(), *((f"{n}.gz", gzip.compress(c)) for n, c in names.items()), ("png-images-idx3-ubyte", b"\x89PNG\r\n\x1a\n" + b"\xff" * 12)])
    assert sorted((r.record, list(r.pixels), r.label) for r in idx.read_idx_images(files).collect()) == [(0, [1, 2], 7), (1, [3, 4], 8)]
    assert idx.idx_file_check(files).count() == 5
