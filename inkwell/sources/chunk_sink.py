"""Chunk files written by one job: all of them appear at once, or none does."""

from __future__ import annotations

import sys
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from inkwell.sources import npz
from inkwell.sources.fs import exists, file_system, qualified, register_source
from inkwell.sources.npz import encode_rows

SCHEMA = "chunk_no int, pos int, sample_id long, pixels array<smallint>, label int"


def chunk_name(counter: int, final: bool, seconds: int) -> str:
    return f"chunk_{counter:04d}_{'final_' if final else ''}{seconds}.npz"


class ChunkWriter(DataSourceArrowWriter):
    """Tasks write into a hidden folder beside the target, which takes the target's name when all are done."""

    def __init__(self, folder: str, full_size: int | None, seconds: int) -> None:
        self.folder, self.full_size, self.seconds = folder.rstrip("/"), full_size, seconds
        parent, _, name = self.folder.rpartition("/")
        self.hidden = f"{parent}/.{name}.{uuid.uuid4().hex}"

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        """Write the chunks of one partition, whose rows are sorted by chunk and position."""
        import numpy as np
        import pyarrow as pa

        fs, base = file_system(self.hidden)
        fs.create_dir(base, recursive=True)
        held: list = []
        counter = None

        def finish() -> None:
            rows = pa.Table.from_batches(held)
            name = chunk_name(counter, self.full_size is not None and rows.num_rows < self.full_size, self.seconds)
            # A task that runs again, or twice at once, writes the same content under a name of its own first.
            part = f"{base}/.{name}.{uuid.uuid4().hex}"
            with fs.open_output_stream(part) as f:
                f.write(encode_rows(rows))
            fs.move(part, f"{base}/{name}")

        for batch in iterator:
            chunks = np.asarray(batch.column("chunk_no"))
            cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(chunks)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if held and int(chunks[start]) != counter:
                    finish()
                    held = []
                counter = int(chunks[start])
                held.append(batch.slice(start, end - start))
        if held:
            finish()
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        fs, hidden = file_system(self.hidden)
        fs.create_dir(hidden, recursive=True)  # a table without rows gives an empty folder
        fs.move(hidden, file_system(self.folder)[1])

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        from pyarrow.fs import FileType

        fs, hidden = file_system(self.hidden)
        if fs.get_file_info(hidden).type != FileType.NotFound:
            fs.delete_dir(hidden)


class ChunkFiles(DataSource):
    """``df.write.format("chunk_files")``: rows sorted by chunk, all of a chunk in one partition."""

    @classmethod
    def name(cls) -> str:
        return "chunk_files"

    def writer(self, schema, overwrite: bool) -> ChunkWriter:
        full = self.options.get("fullSize")
        return ChunkWriter(self.options["path"], int(full) if full else None, int(self.options["seconds"]))


def write_chunk_files(samples: DataFrame, target: str, full_size: int | None = None, seconds: int | None = None) -> None:
    """Write each chunk of ``samples`` as one file of the landing format into the new folder ``target``.

    ``samples`` has ``chunk_no``, ``pos`` (which orders a chunk's rows), ``sample_id``, ``pixels`` and
    ``label``. A chunk of fewer than ``full_size`` rows is named final. The folder appears with all
    its files once every task has ended; a job that fails or stops leaves no visible chunk. On a
    store without an atomic rename of folders, files appear one after another at the very end.
    """
    spark = samples.sparkSession
    if exists(spark, target):
        raise FileExistsError(f"{target} exists; a set of chunks is written as a new folder")
    register_source(spark, ChunkFiles, sys.modules[__name__], npz)
    rows = samples.select(*(F.col(c.split()[0]).cast(c.split()[1]) for c in SCHEMA.split(", ")))
    options = {"seconds": int(time.time()) if seconds is None else seconds} | ({"fullSize": full_size} if full_size else {})
    sorted_rows = rows.repartition("chunk_no").sortWithinPartitions("chunk_no", "pos")
    sorted_rows.write.format("chunk_files").options(**options).mode("append").save(qualified(spark, target))
