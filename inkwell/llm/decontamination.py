"""Passages of a benchmark inside documents, found with the q-gram lemma and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.words import LOWER, buffers
from inkwell.session import ship_package
from inkwell.tables import load

Q = 10  # bytes in a q-gram
BLOCK_BYTES = 2 << 20  # benchmark text that is searched for at once
_PIECE = 1 << 20
_LEAKS = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"
# ASCII letters and digits, and all other characters beyond ASCII, count; case does not.
_COUNTS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _grams(x: np.ndarray) -> np.ndarray:
    """A 32-bit hash of every run of Q bytes."""
    x = x.astype(np.uint32) * np.uint32(0x9E3779B1) + np.uint32(0x7F4A7C15)
    x ^= x >> np.uint32(15)
    base = 0x85EBCA6B
    power = lambda n: np.uint32(pow(base, n, 1 << 32))
    two = x[:-1] * power(1) + x[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    ten = eight[:-2] * power(2) + two[8:]
    return ten ^ (ten >> np.uint32(16))


def edits_within(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """The fewest edits that turn ``item`` into a part of ``text``, and that part's start and end.

    Only alignments that drift at most len(text) - len(item) places are looked at, which is
    the whole band that ``text`` leaves. None if it takes more than ``most`` edits.
    """
    at = np.arange(len(text) + 1)
    cost = np.zeros(len(text) + 1, np.int64)
    start = at.copy()
    for i, byte in enumerate(item):
        step = cost[:-1] + (text != byte)
        drop = cost + 1
        take = np.append(False, step < drop[1:])
        cost = np.where(take, np.append(0, step), drop)
        start = np.where(take, np.append(0, start[:-1]), start)
        # An insertion comes from the cheapest cell further left.
        best = np.minimum.accumulate((cost - at) * (len(text) + 1) + (len(text) - at))
        value, origin = np.floor_divide(best, len(text) + 1), len(text) - np.mod(best, len(text) + 1)
        start = np.where(value + at < cost, start[origin], start)
        cost = np.minimum(cost, value + at)
        if cost.min() > most:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


class _Items:
    """The q-grams of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str], share: float) -> None:
        data, offsets = buffers(pa.array(texts, pa.string()))
        kept = [LOWER[x[_COUNTS[x]]] for x in (data[a:b] for a, b in zip(offsets, offsets[1:]))]
        whole = [(i, x) for i, x in zip(ids, kept) if len(x) >= Q]  # fewer letters prove nothing
        self.ids, self.letters = [i for i, _ in whole], [x for _, x in whole]
        size = np.array([len(x) for x in self.letters], np.int64)
        self.most = np.minimum((size * share).astype(np.int64), (size - Q) // Q)
        self.least = size - Q + 1 - Q * self.most  # common q-grams that so many edits leave at least
        self.band = int(self.most.max(initial=0)) + 1
        grams = [_grams(x) for x in self.letters]
        every = np.concatenate(grams) if grams else np.empty(0, np.uint32)
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order] if grams else np.empty(0, np.int64)
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else np.empty(0, np.int64)
        self.known = np.zeros(1 << 22, bool)
        self.known[self.grams >> np.uint32(10)] = True

    def regions(self, letters: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items, and where they may begin in ``letters``: bands of diagonals with enough common q-grams."""
        if len(letters) < Q or not len(self.grams):
            return
        grams = _grams(letters)
        at = np.flatnonzero(self.known[grams >> np.uint32(10)])
        low, high = (np.searchsorted(self.grams, grams[at], side=s) for s in ("left", "right"))
        found = np.repeat(np.arange(len(at)), high - low)
        if not len(found):
            return
        entry = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[found]
        owner = self.owner[entry]
        diagonal = at[found] - self.place[entry] + (1 << 32)
        bands = diagonal // self.band  # each diagonal is in this band and the one before
        key = np.concatenate([(bands << 24) | owner, ((bands - 1) << 24) | owner])
        key, count = np.unique(key, return_counts=True)
        owner = key & ((1 << 24) - 1)
        enough = count >= self.least[owner]
        for o, b in zip(owner[enough].tolist(), (key[enough] >> 24).tolist()):
            yield o, b * self.band - (1 << 32)


def _search(items: _Items, text: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Verified places of items in one text: item, first and last byte + 1, edits."""
    best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
    longest = max(map(len, items.letters), default=0) + 4 * items.band
    where = np.flatnonzero(_COUNTS[text])
    letters = LOWER[text[where]]
    for at in range(0, max(1, len(letters) - longest), _PIECE):
        piece = letters[at : at + _PIECE + longest]
        for o, first in items.regions(piece):
            item, most = items.letters[o], int(items.most[o])
            a = max(0, first - most)
            b = min(len(piece), first + 2 * items.band + len(item) + most)
            hit = edits_within(item, piece[a:b], most)
            if hit:
                edits, start, end = hit
                start, end = at + a + start, at + a + end
                key = (items.ids[o], end)
                best[key] = min(best.get(key, (most + 1,)), (edits, int(where[start]), int(where[end - 1]) + 1, items.ids[o]))
    return sorted((i, a, b, e) for e, a, b, i in best.values())


def mark_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.08) -> DataFrame:
    """Add ``leaks`` to ``docs``: where benchmark items stand in each text, as (item_id, start, end, edits).

    An item counts when at most ``share`` of its letters and digits have to be edited to turn
    it into a part of the text; case, spaces and punctuation do not count. Positions are characters,
    the end exclusive. Items with fewer than ten letters never match. Null texts and items have
    no leaks. All rows and columns of ``docs`` stay; a column ``leaks`` is replaced.

    The benchmark is searched for in blocks of bounded size, each in one pass over the texts.
    A region is aligned only if a band of diagonals holds as many common q-grams as the
    edits must leave. No document is compared with another.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(_LEAKS))
    block: list[tuple[int, str]] = []
    size = 0

    def searched(docs: DataFrame) -> DataFrame:
        shared = spark.sparkContext.broadcast(([i for i, _ in block], [t for _, t in block]))

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = _Items(*shared.value, share)
            for batch in batches:
                data, offsets = buffers(batch.column("text"))
                before = batch.column("leaks").to_pylist()
                leaks = []
                for k, old in enumerate(before):
                    text = data[offsets[k] : offsets[k + 1]]
                    found = _search(items, text)
                    if found:
                        chars = np.append(0, np.cumsum((text & 0xC0) != 0x80))
                        # The last byte of a character may be followed by its other bytes.
                        old = old + [{"item_id": i, "start": int(chars[a + 1]) - 1, "end": int(chars[b]), "edits": e} for i, a, b, e in found]
                    leaks.append(old)
                at = batch.schema.get_field_index("leaks")
                kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))
                yield batch.set_column(at, "leaks", pa.array(leaks, kind))

        return docs.mapInArrow(mark, docs.schema)

    for row in benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_BYTES:
            docs, block, size = searched(docs), [], 0
    return searched(docs) if block else docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and the edits it took."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    marked = mark_leaks(docs, load(spark, folder, "benchmark"))
    return marked.select("doc_id", F.inline("leaks"))
