"""Word combinations that occur together more often than their parts suggest, per language.

Phrases grow by one word at a time. The frequent words of a corpus get numbers by falling
frequency, and neighbouring numbers are counted as pairs. The frequent pairs are numbered and
counted in the same way: two pairs that overlap make a phrase of three words, and so on.
Pairs of small numbers fall into tiles of a table. A tile with many pairs is counted in place,
by direct addressing; all other pairs are counted by sorting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from inkwell.llm.storage import saved, workspace
from inkwell.llm.words import LOWER, buffers, mixed, word_hashes
from inkwell.session import ship_package
from inkwell.tables import load

RANKED = 1 << 17  # words, or phrases of one length, that get a number; the others go by their hash
SIDE = 10  # a tile spans 2**SIDE numbers each way
DENSE = 1 << 16  # pairs that make a tile worth counting in place
FILTER = 1 << 27  # bits that tell frequent hashes apart: 16 MB, whatever the size of the corpus
SEGMENT = 1 << 15  # bits of one value of bitmap_construct_agg
HELD = 1 << 20  # pairs held before they are counted
TEXT = 1 << 22  # bytes of text taken at once

# Spaces and tabs end a word (0); punctuation and line ends also end a phrase (2).
KINDS = np.ones(256, np.uint8)
KINDS[[0x20, 0x09]] = 0
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2

NOTHING = np.iinfo(np.int64).min  # the number of a gap, and of whatever is not frequent
UNNUMBERED = np.uint64(1 << 63)


class Numbers(NamedTuple):
    """Numbers of the frequent words or phrases of one length."""

    frequent: np.ndarray  # FILTER bits by the last bits of the hash; some others pass too
    hashes: np.ndarray  # of those with a rank, sorted
    ranks: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of each hash, or a negative number that stands for the hash itself."""
        place = hashes & np.uint64(FILTER - 1)
        passed = np.flatnonzero((self.frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1) & (hashes != 0))
        numbers = np.full(len(hashes), NOTHING)
        some = hashes[passed]
        numbers[passed] = (some | UNNUMBERED).view(np.int64)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, some), len(self.hashes) - 1)
            ranked = self.hashes[at] == some
            numbers[passed[ranked]] = self.ranks[at[ranked]]
        return numbers


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash per pair of numbers; 0 where either is NOTHING."""
    hashes = mixed(mixed(~first.view(np.uint64)) + second.view(np.uint64))
    hashes[(first == NOTHING) | (second == NOTHING)] = 0
    return hashes


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of about TEXT bytes with the bytes of their texts and where each begins; a longer text stays whole."""
    for batch in batches:
        data, offsets = buffers(batch.column("text"))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + TEXT, side="right")) - 1)
            yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


def _words(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and row of every word in order; punctuation has the hash 0. Languages share no hash."""
    hashes, starts = word_hashes(data, offsets, KINDS)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    hashes = mixed(hashes + np.asarray(batch.column("tongue")).view(np.uint64)[rows])
    hashes[KINDS[data[starts]] == 2] = 0
    return hashes, starts, rows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in _slices(batches):
        hashes, starts, rows = _words(batch, data, offsets)
        distinct, at, n = np.unique(hashes, return_index=True, return_counts=True)
        if len(distinct) and distinct[0] == 0:
            distinct, at, n = distinct[1:], at[1:], n[1:]
        if not len(distinct):
            continue
        gaps = np.append(np.flatnonzero(KINDS[data] != 1), len(data))
        first = starts[at]
        sizes = np.minimum(gaps[np.searchsorted(gaps, first)], offsets[rows[at] + 1]) - first
        ends = np.cumsum(sizes)
        letters = LOWER[data[np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)]]
        texts = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(0, ends)), pa.py_buffer(letters))
        columns = [pa.array(distinct.view(np.int64)), batch.column("lang").take(pa.array(rows[at])), texts.cast(pa.string()), pa.array(n)]
        yield pa.RecordBatch.from_arrays(columns, ["hash", "lang", "phrase", "n"])


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers with their counts."""
    found = []
    ranked = (first >= 0) & (second >= 0)
    a, b = first[~ranked], second[~ranked]
    if len(a):  # numbers that stand for hashes have no place in a table
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        cuts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        found.append((a[cuts], b[cuts], np.diff(np.append(cuts, len(a)))))
    a, b = first[ranked], second[ranked]
    side = RANKED >> SIDE
    tile = (a >> SIDE) * side + (b >> SIDE)
    order = np.argsort(tile.astype(np.uint16), kind="stable")
    a, b = a[order], b[order]
    ends = np.cumsum(np.bincount(tile, minlength=side * side))
    sparse = np.ones(len(a), bool)
    low = (1 << SIDE) - 1
    for t in np.flatnonzero(np.diff(ends, prepend=0) >= DENSE):
        inside = slice(ends[t - 1] if t else 0, ends[t])
        counts = np.bincount((a[inside] & low) << SIDE | b[inside] & low)
        cells = np.flatnonzero(counts)
        found.append((((t // side) << SIDE) + (cells >> SIDE), ((t % side) << SIDE) + (cells & low), counts[cells]))
        sparse[inside] = False
    cells, counts = np.unique(a[sparse] * RANKED + b[sparse], return_counts=True)
    found.append((cells // RANKED, cells % RANKED, counts))
    return tuple(np.concatenate(c) for c in zip(*found))


def _neighbours(docs: DataFrame, levels: list[Broadcast]) -> DataFrame:
    """Counts of neighbouring frequent phrases, each as long as there are ``levels``: first, second, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in count_pairs(*(np.concatenate(c) for c in zip(*held)))], ["first", "second", "n"])

        for batch, data, offsets in _slices(batches):
            hashes, _, rows = _words(batch, data, offsets)
            hashes = np.insert(hashes, np.flatnonzero(np.diff(rows)) + 1, 0)  # a gap between texts
            numbers = levels[0].value.of(hashes)
            for level in levels[1:]:
                numbers = level.value.of(_pair_hashes(numbers[:-1], numbers[1:]))
            both = np.flatnonzero((numbers[:-1] != NOTHING) & (numbers[1:] != NOTHING))
            held.append((numbers[both], numbers[both + 1]))
            size += len(both)
            if size >= HELD:
                yield counted()
                held, size = [], 0
        if size:
            yield counted()

    return docs.mapInArrow(count, "first long, second long, n long").groupBy("first", "second").agg(F.sum("n").alias("a"))


def _number(frequent: DataFrame, ranked: int) -> Numbers:
    """Number the rows of ``frequent`` (hash, a) by falling ``a``; what reaches the driver has a fixed bound."""
    # The filter comes as at most FILTER / SEGMENT bitmaps, the ranked hashes as at most ``ranked`` rows.
    place = F.pmod("hash", F.lit(FILTER)) + 1
    bits = np.zeros((FILTER // SEGMENT, SEGMENT // 8), np.uint8)
    for segment, bitmap in frequent.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect():
        bits[segment - 1] = np.frombuffer(bitmap, np.uint8)
    size = F.floor(F.log2("a") * 16)
    total, least = 0, None
    for bucket, n in sorted(frequent.groupBy(size).count().collect(), reverse=True):  # under 1,024 sizes
        total += n
        if total > ranked:
            break
        least = bucket
    top = frequent.where(size >= least if least is not None else F.lit(False)).select("hash", "a").toArrow()
    hashes, a = np.asarray(top["hash"], np.int64).view(np.uint64), np.asarray(top["a"], np.int64)
    ranks = np.empty(len(a), np.int64)
    ranks[np.lexsort((hashes, -a))] = np.arange(len(a))
    order = np.argsort(hashes)
    return Numbers(bits.ravel(), hashes[order], ranks[order])


@F.arrow_udf(LongType())
def _pair_hash(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array(_pair_hashes(np.asarray(first), np.asarray(second)).view(np.int64))


def find_phrases(docs: DataFrame, least: int = 30, longest: int = 4, share: int = 80, ranked: int = RANKED) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times or more: lang, phrase, a, l, r, n, score.

    ``docs`` has ``text`` and ``lang``; a null language is ``und``. Letters A-Z are lower-cased.
    Phrases do not cross punctuation or line ends; overlapping occurrences all count. ``a`` counts the
    phrase, ``n`` all words of the language. ``score`` is a million times the share that
    the phrase has in its two parts, 2a / (l + r), at the cut where it is lowest. A phrase is left
    out if ``share`` percent of its occurrences, or more, belong to one longer phrase.

    Null and empty texts have no words; repeated rows count each time; without frequent phrases the
    result is empty. Counts are exact, however many words there are. The ``ranked`` most frequent ones
    (at most RANKED) are numbered, the others told apart by 63 bits of their hash: among a hundred
    million of them, the chance that any two are taken for one is about one in 2,000.
    """
    spark = docs.sparkSession
    ship_package(spark)
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("tongue"), "text")
    levels: list[Broadcast] = []
    with workspace(spark, "phrases") as save:
        counted = docs.mapInArrow(_count_words, "hash long, lang string, phrase string, n long")
        words = save(counted.groupBy("hash", "lang", "phrase").agg(F.sum("n").alias("a")))
        totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
        # The counts of a phrase's beginnings and endings, by length, serve to cut it anywhere.
        known = words.where(F.col("a") >= least).select("hash", "lang", "phrase", "a", F.array("a").alias("heads"), F.array("a").alias("tails"))
        phrases = []
        for length in range(2, longest + 1):
            levels.append(spark.sparkContext.broadcast(_number(known, ranked)))
            known = save(known.withColumn("number", _numbering(levels[-1])("hash")))
            longer = save(_lengthened(known, _neighbours(docs, levels).where(F.col("a") >= least)))
            if length > 2:
                within = longer.select(F.explode(F.array("first", "second")).alias("number"), "a").groupBy("number").agg(F.max("a").alias("most"))
                free = F.col("most").isNull() | (100 * F.col("most") < share * F.col("a"))
                phrases.append(known.join(within, "number", "left").where(free).select(longer.columns))
            known = longer
        # At the cut where the score is lowest; equal scores go to the shortest beginning.
        cut = F.expr(
            """array_min(transform(sequence(1, size(heads) - 1), k -> named_struct(
                'score', cast(a as decimal(20)) * 2000000 div (heads[k - 1] + tails[size(tails) - k - 1]),
                'k', k, 'l', heads[k - 1], 'r', tails[size(tails) - k - 1])))"""
        )
        found = reduce(DataFrame.union, phrases, known).withColumn("cut", cut)
        result = saved(found.join(F.broadcast(totals), "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), "phrases")
    for level in levels:
        level.destroy()
    return result


def _numbering(numbers: Broadcast) -> Callable[..., Column]:
    def number(hashes: pa.Array) -> pa.Array:
        return pa.array(numbers.value.of(np.asarray(hashes).view(np.uint64)))

    return F.arrow_udf(number, LongType())


def _lengthened(known: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phrases one word longer than ``known``, from the counted pairs of its numbers."""
    first = known.select(F.col("number").alias("first"), "lang", F.col("phrase").alias("begin"), "heads")
    second = known.select(F.col("number").alias("second"), F.substring_index("phrase", " ", -1).alias("end"), "tails")
    return pairs.join(first, "first").join(second, "second").select(
        _pair_hash("first", "second").alias("hash"),
        "lang",
        F.concat_ws(" ", "begin", "end").alias("phrase"),
        "a",
        F.concat("heads", F.array("a")).alias("heads"),
        F.concat("tails", F.array("a")).alias("tails"),
        "first",
        "second",
    )


def top_phrases(phrases: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each language with their ``rank``: by score, then count, then phrase."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each part, so that no task sorts a whole language.
    parts = W.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = phrases.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= k)
    return best.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= k)


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of 2 to 4 words in each language of the documents."""
    phrases = find_phrases(load(spark, folder, "documents").select("text", "lang"))
    whole = [F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")]
    return top_phrases(phrases, 2000).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", *whole)
