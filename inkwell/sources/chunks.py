"""Landing folders of chunk files: scan, decode, catalogue and write.

The input is a table of files with ``path`` and ``content`` (and optionally
``modification_time`` and ``length``), the shape Spark's ``binaryFile`` source gives.
Decoding runs per file inside ``mapInArrow``; file names are parsed with column
expressions, and counting, gap finding and summaries are Spark aggregations.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.session import ship_package
from inkwell.sources.chunk_sink import chunk_name
from inkwell.sources.fs import exists, file_system, literal
from inkwell.sources.npz import encode_rows

GAP_RUN = 65_536  # missing counters listed from one row

CHUNK_NAME = r"^chunk_(\d+)_(final_)?(\d+)\.npz$"

FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("row_in_file", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.ShortType())),
        T.StructField("label", T.IntegerType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("n_rows", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)


def landing_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """The ``.npz`` files under a landing folder, listed afresh on every call.

    A missing folder reads as no files.
    """
    if not exists(spark, folder):
        return spark.createDataFrame([], FILES_SCHEMA)
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.npz")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(literal(folder))
        .withColumnRenamed("modificationTime", "modification_time")
    )


FileSource = Callable[[DataFrame | None], DataFrame]


def folder_source(spark: SparkSession, folder: str) -> FileSource:
    """Chunk files of a landing folder that may still fill up.

    Called with None it lists the folder anew; called with a table of ``path`` it gives those
    files, so that what is already known is not read again.
    """

    def read(only: DataFrame | None = None) -> DataFrame:
        if only is None:
            return landing_files(spark, folder)
        # Spark lists input files on the driver in any case.
        paths = [literal(r.path) for r in only.select("path").collect()]
        if not paths:
            return spark.createDataFrame([], FILES_SCHEMA)
        return spark.read.format("binaryFile").load(paths).withColumnRenamed("modificationTime", "modification_time")

    return read


def table_source(read_table: Callable[[], DataFrame]) -> FileSource:
    """The same for landing folders given as a table of files, which ``read_table`` reads anew."""

    def read(only: DataFrame | None = None) -> DataFrame:
        return read_table() if only is None else read_table().join(only.select("path"), "path", "left_semi")

    return read


def npz_only(files: DataFrame) -> DataFrame:
    """Files whose path ends in '.npz' (case-sensitive); other files are ignored."""
    return files.filter(F.col("path").endswith(".npz"))


def _decode_batches(iterator):
    import pyarrow as pa

    from inkwell.sources.npz import decode_chunk, malformed_images, whole_labels

    schema = pa.schema(
        [
            ("path", pa.string()),
            ("row_in_file", pa.int32()),
            ("height", pa.int32()),
            ("width", pa.int32()),
            ("pixels", pa.list_(pa.int16())),
            ("label", pa.int32()),
            ("sample_id", pa.int64()),
            ("error", pa.string()),
        ]
    )
    for batch in iterator:
        paths = batch.column(batch.schema.get_field_index("path")).to_pylist()
        contents = batch.column(batch.schema.get_field_index("content"))
        for i, path in enumerate(paths):
            images, labels, ids, err = decode_chunk(contents[i].as_py())
            if err is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int32()),
                     pa.nulls(1, pa.list_(pa.int16())), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64()),
                     pa.array([err])],
                    schema=schema,
                )
                continue
            n, h, w = images.shape
            flat = images.reshape(n, h * w).astype(np.int16)
            starts = pa.array(np.arange(n + 1, dtype=np.int32) * np.int32(h * w))
            malformed = malformed_images(contents[i].as_py())
            if malformed is not None and len(malformed) == n:
                pixels = pa.ListArray.from_arrays(starts, pa.array(flat.ravel()), mask=pa.array(malformed))
            else:
                pixels = pa.ListArray.from_arrays(starts, pa.array(flat.ravel()))
            whole, unfit = whole_labels(labels)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([path] * n, pa.string()),
                    pa.array(np.arange(n, dtype=np.int32)),
                    pa.array(np.full(n, h, dtype=np.int32)),
                    pa.array(np.full(n, w, dtype=np.int32)),
                    pixels,
                    pa.array(whole, mask=unfit),
                    pa.array(ids.astype(np.int64)) if ids is not None else pa.nulls(n, pa.int64()),
                    pa.nulls(n, pa.string()),
                ],
                schema=schema,
            )


def _summary_batches(iterator):
    import pyarrow as pa

    from inkwell.sources.npz import decode_chunk

    for batch in iterator:
        paths = batch.column(batch.schema.get_field_index("path")).to_pylist()
        contents = batch.column(batch.schema.get_field_index("content"))
        out_n, out_e = [], []
        for i in range(len(paths)):
            images, _, _, err = decode_chunk(contents[i].as_py())
            out_n.append(None if err else int(images.shape[0]))
            out_e.append(err)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(out_n, pa.int32()), pa.array(out_e, pa.string())],
            names=["path", "n_rows", "error"],
        )


def decode_chunks(files: DataFrame) -> DataFrame:
    """Decode every '.npz' file: image rows, or one row with an ``error`` for a file that fails."""
    ship_package(files.sparkSession)
    return npz_only(files).select("path", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


def read_chunks(files: DataFrame) -> DataFrame:
    """One row per image of every readable chunk file, in array order."""
    return decode_chunks(files).filter(F.col("error").isNull()).select(
        "path", "row_in_file", "height", "width", "pixels", "label"
    )


def chunk_summary(files: DataFrame) -> DataFrame:
    """Per '.npz' file: decoded row count, or the reason it yields none."""
    ship_package(files.sparkSession)
    return npz_only(files).select("path", "content").mapInArrow(_summary_batches, SUMMARY_SCHEMA)


def chunk_rejects(files: DataFrame) -> DataFrame:
    """Every '.npz' file that yields no rows, with the first reason."""
    return chunk_summary(files).filter(F.col("error").isNotNull()).select("path", "error")


def _name_parts(files: DataFrame) -> DataFrame:
    file_name = F.regexp_extract("path", r"([^/]*)$", 1)
    return files.select(
        "path",
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        file_name.alias("file_name"),
        "length",
    ).select(
        "*",
        F.when(F.regexp_like("file_name", F.lit(CHUNK_NAME)), F.regexp_extract("file_name", CHUNK_NAME, 1).try_cast("int")).alias(
            "counter"
        ),
        F.when(
            F.regexp_like("file_name", F.lit(CHUNK_NAME)), F.regexp_extract("file_name", CHUNK_NAME, 3).try_cast("bigint")
        ).alias("unix_seconds"),
        F.col("file_name").contains("_final_").alias("is_final"),
    )


def chunk_inventory(files: DataFrame) -> DataFrame:
    """Per '.npz' file: folder, name parts, size, and decoded rows or the rejection reason."""
    npz = npz_only(files)
    parts = _name_parts(npz)
    return parts.join(chunk_summary(npz), "path", "left").select(
        "path", "folder", "file_name", "counter", "unix_seconds", "is_final", "length", "n_rows", "error"
    )


def chunk_counter_gaps(files: DataFrame) -> DataFrame:
    """Counters missing between each folder's smallest and largest chunk counter.

    Counters beyond 32 bits count as none. A gap is listed in runs of bounded length, so a
    single odd counter makes many rows but no huge one.
    """
    counters = _name_parts(npz_only(files)).select("folder", F.col("counter").cast("long").alias("counter")).where("counter is not null").distinct()
    after = F.lead("counter").over(Window.partitionBy("folder").orderBy("counter"))
    gaps = counters.select("folder", (F.col("counter") + 1).alias("lo"), (after - 1).alias("hi")).where("lo <= hi")
    runs = gaps.select("folder", "hi", F.explode(F.sequence("lo", "hi", F.lit(GAP_RUN).cast("long"))).alias("lo"))
    every = F.sequence("lo", F.least("hi", F.col("lo") + GAP_RUN - 1))
    return runs.select("folder", F.explode(every.cast("array<int>")).alias("missing_counter"))


# ----------------------------------------------------------------------- writing


def write_npz_chunks_by_folder(rows: DataFrame, full_size: int | None, seconds: int | None = None) -> DataFrame:
    """Write each (folder, chunk_no) group of rows as one chunk file in that folder.

    Folders are qualified paths, so that tasks write where Spark reads.
    A group is one chunk, whose row count the caller bounds. Each file is written
    under a temporary name and renamed when complete, so readers never see a partial
    chunk, and a retried task writes the same name again.
    """
    ship_package(rows.sparkSession)
    seconds = int(time.time()) if seconds is None else int(seconds)
    out_schema = "folder string, counter int, path string, n_rows int"

    def write_group(key, rows):
        import uuid

        import pyarrow as pa

        folder, counter = key[0].as_py(), key[1].as_py()
        rows = rows.sort_by("pos")
        n = rows.num_rows
        name = chunk_name(counter, full_size is not None and n < full_size, seconds)
        fs, base = file_system(folder)
        fs.create_dir(base, recursive=True)
        tmp = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(tmp) as f:
            f.write(encode_rows(rows))
        fs.move(tmp, f"{base}/{name}")
        return pa.table(
            {"folder": [folder], "counter": pa.array([counter], pa.int32()), "path": [f"{folder}/{name}"], "n_rows": pa.array([n], pa.int32())}
        )

    return (
        rows.select("folder", F.col("chunk_no").cast("int").alias("chunk_no"), "pos", "sample_id", "pixels", "label")
        .groupBy("folder", "chunk_no")
        .applyInArrow(write_group, out_schema)
    )


def exported_chunk_summary(files: DataFrame) -> DataFrame:
    """Per chunk file read back: counter, tail flag, rows, first id, label and pixel sums."""
    rows = decode_chunks(files).filter(F.col("error").isNull())
    per = rows.groupBy("path").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.min("sample_id").alias("first_sample_id"),
        F.sum("label").cast("bigint").alias("label_sum"),
        F.sum(F.aggregate("pixels", F.lit(0).cast("bigint"), lambda a, p: a + p.cast("bigint"))).cast("bigint").alias(
            "pixel_sum"
        ),
    )
    return _name_parts(files.select("path", "length")).join(per, "path").select(
        "counter", "is_final", "n_rows", "first_sample_id", "label_sum", "pixel_sum"
    )
