"""Labelled image sets stored as pairs of big-endian IDX files.

An image file holds magic 2051, count, rows and columns (32-bit big-endian) and then
``count x rows x columns`` unsigned bytes; a label file holds magic 2049 and count and
then one byte per record. A valid set is cut into record ranges, so a large file is
decoded by many tasks; only gzip-compressed files, which cannot be split, are read by
one task each. Files come from a folder, where tasks seek to their records, or from a
table with a file per row.
"""

from __future__ import annotations

import struct
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from inkwell.session import ship_package
from inkwell.sources.fs import file_system, qualified, register_source

IMAGE_MAGIC = 2051
LABEL_MAGIC = 2049
IMAGE_SUFFIX = "-images-idx3-ubyte"
LABEL_SUFFIX = "-labels-idx1-ubyte"
HEAD = 16  # bytes of the longer header
RECORDS_PER_SLICE = 4096
RECORDS_PER_TASK = 65_536
IMAGES_SCHEMA = "set string, record int, height int, width int, pixels array<smallint>, label int"


def idx_folder(spark, folder: str) -> DataFrame:
    """The files of a folder of IDX sets, in the ``path, content`` shape the readers take."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .withColumnRenamed("modificationTime", "modification_time")
    )


def _int32(content: str, offset: int) -> Column:
    """The big-endian 32-bit integer at a 0-based byte offset, null past the end."""
    c = F.col(content)
    return F.when(
        F.length(c) >= offset + 4,
        F.pmod(F.conv(F.hex(F.substring(c, offset + 1, 4)), 16, 10).cast("bigint") + 2**31, F.lit(2**32)) - 2**31,
    )


def _inflate(iterator, head_only: bool):
    """Inflated files, or their first HEAD bytes, with their sizes; a damaged file is empty."""
    import gzip
    import io

    import pyarrow as pa

    for batch in iterator:
        heads, sizes = [], []
        for content in batch.column("content"):
            kept, size = [], 0
            try:
                with gzip.open(io.BytesIO(content.as_py())) as f:
                    while piece := f.read(1 << 20):
                        kept.append(piece if not head_only else b"" if size else piece[:HEAD])
                        size += len(piece)
            except Exception:
                kept, size = [], 0
            heads.append(b"".join(kept))
            sizes.append(size)
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), pa.array(heads, pa.binary()), pa.array(sizes, pa.int64())], names=["path", "content", "size"]
        )


def _contents(files: DataFrame, head_only: bool) -> DataFrame:
    """``path, content, size`` with gzip files inflated; ``head_only`` keeps the first HEAD bytes."""
    ship_package(files.sparkSession)
    content = F.substring("content", 1, HEAD) if head_only else F.col("content")
    plain = files.where(~F.col("path").endswith(".gz")).select("path", content.alias("content"), F.length("content").cast("long").alias("size"))
    packed = files.where(F.col("path").endswith(".gz")).select("path", "content")
    return plain.unionByName(packed.mapInArrow(lambda it: _inflate(it, head_only), "path string, content binary, size long"))


def headers(files: DataFrame) -> DataFrame:
    """Per file: header fields, complete records after the header, and its own checks. No row holds more than a header."""
    gz = F.col("path").endswith(".gz")
    base = F.when(gz, F.expr("substring(path, 1, length(path) - 3)")).otherwise(F.col("path"))
    named = _contents(files, True).select("path", "content", "size", gz.alias("gz"), base.alias("base"))
    suffix = lambda of: F.col("base").endswith(of)
    kind = F.when(suffix(IMAGE_SUFFIX), F.lit("images")).when(suffix(LABEL_SUFFIX), F.lit("labels"))
    cut = F.when(kind == "images", len(IMAGE_SUFFIX)).when(kind == "labels", len(LABEL_SUFFIX))
    raw = named.select("path", "content", "size", "gz", F.expr("base").substr(F.lit(1), F.length("base") - cut).alias("set"), kind.alias("kind"))
    is_img = F.col("kind") == "images"
    hdr = F.when(is_img, F.lit(16)).otherwise(F.lit(8))
    rows, cols = _int32("content", 8), _int32("content", 12)
    rec = F.when(is_img, rows * cols).otherwise(F.lit(1))
    complete = F.when((F.col("size") >= hdr) & (rec > 0), F.floor((F.col("size") - hdr) / rec)).otherwise(F.lit(0))
    h = raw.select(
        "path",
        "set",
        "kind",
        "gz",
        # Both header fields are null unless the file holds at least 8 bytes.
        F.when(F.col("size") >= 8, _int32("content", 0)).alias("magic"),
        _int32("content", 4).alias("declared_count"),
        F.when(is_img, rows).alias("rows"),
        F.when(is_img, cols).alias("cols"),
        complete.cast("bigint").alias("complete_records"),
    )
    self_ok = (
        F.when(is_img, F.col("magic") == IMAGE_MAGIC).otherwise(F.col("magic") == LABEL_MAGIC)
        & (F.col("complete_records") >= F.col("declared_count"))
        & F.col("kind").isNotNull()
    )
    return h.withColumn("self_ok", F.coalesce(self_ok, F.lit(False)))


def _paired(h: DataFrame) -> DataFrame:
    """Image and label file of each set; of several files for one part, a sound one, then a plain one."""
    choice = W.partitionBy("set", "kind").orderBy(F.desc("self_ok"), "gz", "path")
    h = h.where(F.col("set").isNotNull()).withColumn("choice", F.row_number().over(choice)).where("choice = 1")
    img = h.filter(F.col("kind") == "images").select(
        "set", F.col("path").alias("img_path"), F.col("self_ok").alias("img_ok"),
        F.col("declared_count").alias("img_count"), "rows", "cols",
    )
    lab = h.filter(F.col("kind") == "labels").select(
        "set", F.col("path").alias("lab_path"), F.col("self_ok").alias("lab_ok"),
        F.col("declared_count").alias("lab_count"),
    )
    return img.join(lab, "set", "full_outer").withColumn(
        "set_ok",
        F.coalesce(F.col("img_ok") & F.col("lab_ok") & (F.col("img_count") == F.col("lab_count")), F.lit(False)),
    )


def idx_file_check(files: DataFrame) -> DataFrame:
    """Each IDX file's header checked against its bytes and its partner file."""
    h = headers(files)
    pairs = _paired(h)
    ok_sets = pairs.select("set", "set_ok")
    return h.join(ok_sets, "set", "left").select(
        "path",
        "kind",
        "gz",
        F.col("magic").cast("int").alias("magic"),
        F.col("declared_count").cast("int").alias("declared_count"),
        F.col("complete_records").cast("int").alias("complete_records"),
        (F.col("self_ok") & F.coalesce(F.col("set_ok"), F.lit(False))).alias("ok"),
    )


def _records(name: str, start: int, rows: int, cols: int, images: bytes, labels: bytes):
    """Image records ``start`` and up of a set as one Arrow batch."""
    import numpy as np
    import pyarrow as pa

    n, size = len(labels), rows * cols
    columns = [
        pa.array([name] * n, pa.string()),
        pa.array(np.arange(start, start + n, dtype=np.int32)),
        pa.array(np.full(n, rows, dtype=np.int32)),
        pa.array(np.full(n, cols, dtype=np.int32)),
        pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * np.int32(size)), pa.array(np.frombuffer(images, np.uint8, n * size).astype(np.int16))),
        pa.array(np.frombuffer(labels, np.uint8).astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["set", "record", "height", "width", "pixels", "label"])


def _decode_slices(iterator):
    for batch in iterator:
        for r in batch.to_pylist():
            yield _records(r["set"], r["start"], r["rows"], r["cols"], r["img"], r["lab"][: r["n"]])


def read_idx_images(files: DataFrame, records_per_slice: int = RECORDS_PER_SLICE) -> DataFrame:
    """One row per image record of every valid set, with its label, from a table of files.

    Sets are chosen by their headers. Every file is cut into slices where it is read, and only
    slices are joined. ``read_idx_folder`` reads files of any size without the table.
    """
    chosen = _paired(headers(files)).where("set_ok and img_count > 0").select("set", "img_path", "lab_path", "img_count", "rows", "cols")
    step = F.lit(records_per_slice).cast("long")
    contents = _contents(files, False)

    def slices(path: str, name: str, head: int, record: Column) -> DataFrame:
        held = F.floor((F.col("size") - head) / record).cast("long")
        sized = contents.select("path", "content", "size", record.cast("long").alias("record")).where((F.col("size") > head) & (record > 0))
        starts = sized.where(held > 0).select("path", "content", "record", F.explode(F.sequence(F.lit(0).cast("long"), held - 1, step)).alias("start"))
        at, length = (head + 1 + F.col("start") * F.col("record")).cast("int"), (step * F.col("record")).cast("int")
        return starts.select(F.col("path").alias(path), "start", F.substring("content", at, length).alias(name))

    images = slices("img_path", "img", 16, _int32("content", 8) * _int32("content", 12))
    labels = slices("lab_path", "lab", 8, F.lit(1))
    cut = images.join(chosen, "img_path").where("start < img_count").join(labels, ["lab_path", "start"])
    whole = [F.col(c).cast("int").alias(c) for c in ("start", "rows", "cols")]
    n = F.least(step, F.col("img_count") - F.col("start")).cast("int").alias("n")
    return cut.select("set", *whole, n, "img", "lab").mapInArrow(_decode_slices, IMAGES_SCHEMA)


class IdxRange(InputPartition):
    """Records ``start`` to ``stop`` of one set; a compressed set is one range."""

    def __init__(self, name: str, images: str, labels: str, start: int, stop: int, rows: int, cols: int) -> None:
        self.name, self.images, self.labels = name, images, labels
        self.start, self.stop, self.rows, self.cols = start, stop, rows, cols


class IdxReader(DataSourceReader):
    """Plans ranges from the files' headers; every task seeks to its own records in both files."""

    def __init__(self, folder: str, per_task: int) -> None:
        self.folder, self.per_task = folder, per_task

    def _header(self, fs, path: str, size: int) -> tuple[int, ...] | None:
        """Count, and for images rows and columns, of a sound file; None for any other."""
        fields = 4 if IMAGE_SUFFIX in path else 2
        try:
            with fs.open_input_stream(path) as f:  # inflates by the file's suffix
                magic, *header = struct.unpack(f">{fields}i", f.read(4 * fields))
        except (OSError, struct.error):
            return None
        record = header[1] * header[2] if fields == 4 else 1
        known = magic == (IMAGE_MAGIC if fields == 4 else LABEL_MAGIC) and min(header) >= 0 and record > 0
        # The size of a compressed file shows only once it is read.
        whole = path.endswith(".gz") or size >= 4 * fields + header[0] * record
        return tuple(header) if known and whole else None

    def partitions(self) -> list[IdxRange]:
        from pyarrow.fs import FileSelector

        fs, base = file_system(self.folder)
        root = self.folder.removesuffix(base)
        found: dict[tuple[str, str], tuple[str, tuple[int, ...]]] = {}
        # Of two files for one part the plain one counts, if it is sound.
        for info in sorted(fs.get_file_info(FileSelector(base, recursive=True)), key=lambda i: (i.path.endswith(".gz"), i.path)):
            name = info.path.removesuffix(".gz")
            for suffix in (IMAGE_SUFFIX, LABEL_SUFFIX):
                key = (name.removesuffix(suffix), suffix)
                if name.endswith(suffix) and key not in found and (header := self._header(fs, info.path, info.size)):
                    found[key] = info.path, header
        ranges = []
        for name in sorted({name for name, _ in found}):
            images, labels = found.get((name, IMAGE_SUFFIX)), found.get((name, LABEL_SUFFIX))
            if not images or not labels or images[1][0] != labels[1][0]:
                continue
            count, rows, cols = images[1]
            packed = images[0].endswith(".gz") or labels[0].endswith(".gz")
            for start in range(0, count, max(1, count if packed else self.per_task)):
                stop = count if packed else min(start + self.per_task, count)
                ranges.append(IdxRange(root + name, images[0], labels[0], start, stop, rows, cols))
        return ranges

    def read(self, part: IdxRange):
        fs, _ = file_system(self.folder)
        size = part.rows * part.cols

        def opened(path: str, at: int):
            f = fs.open_input_stream(path) if path.endswith(".gz") else fs.open_input_file(path)
            f.read(at) if path.endswith(".gz") else f.seek(at)
            return f

        def batches():
            with opened(part.images, 16 + part.start * size) as images, opened(part.labels, 8 + part.start) as labels:
                for at in range(part.start, part.stop, RECORDS_PER_SLICE):
                    n = min(RECORDS_PER_SLICE, part.stop - at)
                    pixels, marks = images.read(n * size), labels.read(n)
                    if len(pixels) < n * size or len(marks) < n:
                        raise EOFError(f"{part.name} ends before record {at + n}")
                    yield _records(part.name, at, part.rows, part.cols, pixels, marks)

        if part.images.endswith(".gz") or part.labels.endswith(".gz"):
            try:  # a compressed set is read once to see whether it is whole
                for _ in batches():
                    pass
            except (OSError, EOFError):
                return
        yield from batches()


class IdxImages(DataSource):
    """``spark.read.format("idx_images").load(folder)``: labelled images of the IDX sets in a folder."""

    @classmethod
    def name(cls) -> str:
        return "idx_images"

    def schema(self) -> str:
        return IMAGES_SCHEMA

    def reader(self, schema: T.StructType) -> IdxReader:
        return IdxReader(self.options["path"], int(self.options.get("recordsPerTask", RECORDS_PER_TASK)))


def read_idx_folder(spark: SparkSession, folder: str, records_per_task: int = RECORDS_PER_TASK) -> DataFrame:
    """The rows of ``read_idx_images`` for the files in a folder, whatever their size.

    Tasks read record ranges straight from the files, so no file is ever a row or held
    whole. Only compressed sets, which cannot be entered in the middle, are read by one task each.
    """
    register_source(spark, IdxImages, sys.modules[__name__])
    return spark.read.format("idx_images").option("recordsPerTask", records_per_task).load(qualified(spark, folder))
