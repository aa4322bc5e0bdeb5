"""Lines that repeat an earlier line of the corpus, exactly or with few words edited.

Short lines may have one word edited. Two lines differ by one word exactly when leaving out
that word makes them equal. All such variants of all lines would be many times the corpus, so
only lines that share one half with another line get theirs; an edit leaves one half as it
was, so no pair is lost.

Longer lines may have one word in ten edited. They are cut into parts of ten words, counted
from the start in the first half and from the end in the second. Each line is compared by
edit distance with the earliest line that has the same part in the same place, which settles
most copies. Those that are left are compared with all earlier lines that share a part with
them, up to the first one that is near. Before that, small bitmaps of their words, and for very
long lines counts of them, tell most pairs apart that differ in too many words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.storage import saved, spare, workspace
from inkwell.llm.words import _BASE, _INVERSE, _powers, buffers, mixed, word_hashes
from inkwell.session import ship_package
from inkwell.tables import load

PART = 10  # words
SHORT = 2 * PART  # up to here a line may have one word edited, from here on one in ten
MOST_EDITS = 100  # words; bounds the time to compare two very long lines
_CODES = 3  # side of the rows that hold a longer line's codes

_LINES = "doc long, doc_id long, line int, same long, halves array<long>, parts array<long>"
_BITMAP = ["bits0", "bits1", "bits2", "bits3"]  # of a longer line's words
_VARIANTS = "key long, side int, same long, doc_id long, line int, codes string, words int, counts array<int>, " + ", ".join(f"{b} long" for b in _BITMAP)
COUNTED = 200  # words; from here on a bitmap is nearly full, and words are counted in as many groups as follow
_GROUPS = 64


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line and first word of every line that has a word, and the hashes of all words."""
    data, offsets = buffers(texts)
    hashes, starts = word_hashes(data, offsets)
    feeds = np.flatnonzero(data == 10)
    text = np.searchsorted(offsets, starts, side="right") - 1
    line = np.searchsorted(feeds, starts) - np.searchsorted(feeds, offsets)[text]
    new = np.ones(len(starts), bool)
    new[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
    return text[new], line[new], np.flatnonzero(new), hashes


def _prefixes(words: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, 2 ... words."""
    size = max(1024, 1 << int(len(words)).bit_length())
    return np.append(np.uint64(0), np.cumsum(words * _powers(_BASE, size)[: len(words)], dtype=np.uint64))


def _wholes_and_halves(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each line, and of its halves in three cuts, for lines that begin at ``first``.

    Of a line and another with one word more, less or changed, one half is equal in one of the cuts.
    """
    before = _prefixes(words)
    inverse = _powers(_INVERSE, max(1024, 1 << int(len(words) + 1).bit_length()))
    run = lambda a, b: (before[b] - before[a]) * inverse[a]
    end = np.append(first[1:], len(words))
    n = end - first
    odd = n % 2 == 1
    third = np.where(odd, run(first, first + (n + 1) // 2) + np.uint64(1), run(end - np.maximum(n // 2 - 1, 0), end) + np.uint64(2))
    halves = np.stack([run(first, first + n // 2) + np.uint64(1), run(end - n // 2, end) + np.uint64(2), third], axis=1)
    return mixed(run(first, end)), mixed(halves)


def _parts(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of all lines that begin at ``first``, with their places, and how many each line has."""
    before = _prefixes(words)
    inverse = _powers(_INVERSE, max(1024, 1 << int(len(words) + 1).bit_length()))
    end = np.append(first[1:], len(words))
    half = (end - first) // SHORT
    line = np.repeat(np.arange(len(first)), 2 * half)
    at = np.arange(len(line)) - np.repeat(np.cumsum(2 * half) - 2 * half, 2 * half)
    back = at - half[line]
    start = np.where(back < 0, first[line] + PART * at, end[line] - PART * (back + 1))
    place = np.where(back < 0, 2 * at, 2 * back + 1).astype(np.uint64)
    return mixed(mixed((before[start + PART] - before[start]) * inverse[start]) + place), 2 * half


def _codes(words: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Each line as a string with one character per word, so that edits of characters are edits of words, and a bitmap and counts of its characters.

    Two words get the same of a million characters by chance only.
    """
    n = end - first
    each = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
    point = (words[each] >> np.uint64(44)) + np.uint64(0x10000)
    utf8 = np.stack([0xF0 | point >> np.uint64(18), *(0x80 | point >> np.uint64(s) & np.uint64(0x3F) for s in (12, 6, 0))], axis=1).astype(np.uint8)
    cuts = np.append(0, np.cumsum(4 * n)).astype(np.int64)
    bits = np.zeros((len(n), len(_BITMAP)), np.uint64)
    place = (point >> np.uint64(6) & np.uint64(len(_BITMAP) - 1)).astype(np.int64)
    np.bitwise_or.at(bits, (np.repeat(np.arange(len(n)), n), place), np.uint64(1) << (point & np.uint64(63)))
    counted = n >= COUNTED
    group = (np.repeat(np.cumsum(counted) - 1, n) * _GROUPS + (point & np.uint64(_GROUPS - 1)).astype(np.int64))[np.repeat(counted, n)]
    counts = np.bincount(group, minlength=counted.sum() * _GROUPS).astype(np.int32)
    counts = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counted * _GROUPS)), pa.int32()), pa.array(counts))
    return pa.LargeStringArray.from_buffers(len(n), pa.py_buffer(cuts), pa.py_buffer(utf8.tobytes())).cast(pa.string()), bits, counts


def _variants(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a line and what they mean.

    Side 0: the line without one word, and that word's place. Lines with such a key in common
    differ in that word only. Side 1: the line itself. Side 2: the line without one word. A
    line with a side-1 key that is another's side-2 key lacks one word of it.
    """
    before = _prefixes(words)
    n = len(words)
    without = before[:-1] + (before[n] - before[1:]) * np.uint64(_INVERSE)
    shorter = np.unique(without)
    keys = np.concatenate([mixed(without * np.uint64(_BASE) + np.arange(n, dtype=np.uint64) + np.uint64(1)), mixed(before[n:]), mixed(shorter)])
    return keys, np.repeat([0, 1, 2], [n, 1, len(shorter)])


def _read_lines(least: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                text, line, first, words = _lines(part.column("text"))
                whole, halves = _wholes_and_halves(words, first)
                n = np.diff(np.append(first, len(words)))
                short = (n >= least) & (n <= SHORT)
                cuts = pa.array(np.append(0, np.cumsum(3 * short)), pa.int32())
                parts, count = _parts(words, first)
                count[n < least] = 0
                parts = parts[np.repeat(n >= least, 2 * (n // SHORT))]
                ends = pa.array(np.append(0, np.cumsum(count)), pa.int32())
                text = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(text), part.column("doc_id").take(text), pa.array(line, pa.int32()), pa.array(whole.view(np.int64)), pa.ListArray.from_arrays(cuts, pa.array(halves[short].ravel().view(np.int64))), pa.ListArray.from_arrays(ends, pa.array(parts.view(np.int64)))],
                    ["doc", "doc_id", "line", "same", "halves", "parts"],
                )

    return read


def _read_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            asked = [set(x) for x in part.column("lines").to_pylist()]
            text, line, first, words = _lines(part.column("text"))
            whole, _ = _wholes_and_halves(words, first)
            end = np.append(first[1:], len(words))
            rows = [k for k, (t, n) in enumerate(zip(text.tolist(), line.tolist())) if n in asked[t]]
            if not rows:
                continue
            rows = np.array(rows)
            short = rows[end[rows] - first[rows] <= SHORT]
            long = rows[end[rows] - first[rows] >= SHORT]
            made = [_variants(words[first[k] : end[k]]) for k in short]
            keys = np.concatenate([k for k, _ in made] + [np.zeros(len(long), np.uint64)])
            sides = np.concatenate([s for _, s in made] + [np.full(len(long), _CODES)])
            of = np.concatenate([np.repeat(short, [len(k) for k, _ in made]), long]).astype(np.int64)
            codes, bits, counts = _codes(words, first[long], end[long])
            codes, counts = (pa.concat_arrays([pa.nulls(len(of) - len(long), a.type), a]) for a in (codes, counts))
            bits = np.concatenate([np.zeros((len(of) - len(long), len(_BITMAP)), np.uint64), bits]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(sides, pa.int32()), pa.array(whole[of].view(np.int64)), part.column("doc_id").take(pa.array(text[of])), pa.array(line[of], pa.int32()), codes, pa.array((end - first)[of], pa.int32()), counts, *map(pa.array, bits.T.copy())],
                ["key", "side", "same", "doc_id", "line", "codes", "words", "counts", *_BITMAP],
            )


def _near_lead() -> F.Column:
    """Whether the line ``lead_`` is earlier and few enough edits away.

    Each word that only one of two lines has takes an edit, and each bit that only one bitmap has stands for such a word.
    An edit changes two counts by one at most.
    """
    most = f"least({MOST_EDITS}, greatest(words, lead_words) div 10)"
    own, others = (" + ".join(f"bit_count({x} & ~{y})" for x, y in pairs) for pairs in ([(b, f"lead_{b}") for b in _BITMAP], [(f"lead_{b}", b) for b in _BITMAP]))
    apart = "aggregate(zip_with(counts, lead_counts, (a, b) -> abs(a - b)), 0, (sum, each) -> sum + each)"
    alike = f"(size(counts) = 0 or size(lead_counts) = 0 or {apart} <= 2 * {most})"
    return F.expr(f"{own} <= {most} and {others} <= {most} and lead_at < at and {alike} and levenshtein(codes, lead_codes, {most}) >= 0")


def drop_repeated_lines(docs: DataFrame, least_words: int = 10) -> DataFrame:
    """Remove from each text of ``docs`` the lines that repeat an earlier line, and count them in ``lines_removed``.

    Lines are ordered by ``doc_id``, then by their place. A line goes when an earlier line has
    the same words, whatever their case and spacing, or, from ``least_words`` words on, when an
    earlier line differs from it by one word changed, added or left out. From 20 words on,
    one word in ten of the longer line may differ, up to 100 words; compared are all earlier
    lines with ten words in the same place. An earlier line counts even if it goes itself. Lines without words stay. All rows stay, with an empty text if no
    line is left; null texts stay null. Rows that repeat an id and its text all keep the same
    lines. Other columns pass through; a column ``lines_removed`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lines_removed")
    doc, removed = spare(docs, "_doc"), spare(docs, "_gone")
    docs = docs.withColumn(doc, F.xxhash64("doc_id", "text"))
    texts = docs.select(F.col(doc).alias("doc"), F.col("doc_id").cast("long"), "text")
    with workspace(docs.sparkSession, "line-dedup") as save:
        lines = save(texts.mapInArrow(_read_lines(least_words), _LINES))
        place = F.struct("doc_id", "doc", "line")
        firsts = lines.groupBy("same").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.first("halves").alias("halves"), F.first("parts").alias("parts"))
        firsts = save(firsts.where("first != last or size(halves) > 0 or size(parts) > 0"))

        halves = firsts.select("same", "first", F.explode("halves").alias("half"))
        common = halves.groupBy("half").agg(F.min("same").alias("a"), F.max("same").alias("b")).where("a != b").select("half")
        paired = halves.join(common, "half").select(F.col("first.doc").alias("doc"), F.col("first.line").alias("line"))

        parts = firsts.select("same", "first.doc_id", "first.line", F.explode("parts").alias("part"))
        leading = parts.groupBy("part").agg(F.min(F.struct("doc_id", "line", "same")).alias("lead"), F.max("same").alias("a"), F.min("same").alias("b"), F.count("*").alias("lines"))
        leading = leading.where("a != b").select("part", F.col("lead.same").alias("lead"), "lines")
        pairs = save(parts.join(leading, "part").where("same != lead").select("same", "lead").distinct())
        compared = pairs.select(F.explode(F.array("same", "lead")).alias("same")).distinct()
        compared = firsts.join(compared, "same").select(F.col("first.doc").alias("doc"), F.col("first.line").alias("line"))

        asked = paired.union(compared).groupBy("doc").agg(F.collect_set("line").alias("lines"))
        variants = save(texts.join(asked, "doc").select("doc", "doc_id", "text", "lines").mapInArrow(_read_variants, _VARIANTS))
        at = F.struct("doc_id", "line")
        line = ["codes", "words", "counts", *_BITMAP, "at"]
        coded = variants.withColumn("at", at).where(F.col("side") == _CODES).select("same", *line).dropDuplicates(["same"])
        leads = coded.select(F.col("same").alias("lead"), *(F.col(c).alias(f"lead_{c}") for c in line))
        edited = save(pairs.join(coded, "same").join(leads, "lead").where(_near_lead()).select("same").distinct())

        # Two lines with a part in common have been compared; among more, a line may be near another than the earliest.
        unsettled = parts.join(leading.where("lines > 2"), "part").where("same != lead").select("part", "same")
        unsettled = save(unsettled.join(edited, "same", "left_anti"))
        earlier = parts.select("part", F.col("same").alias("lead")).join(unsettled.select("part").distinct(), "part").join(leads, "lead")
        earlier = earlier.withColumnRenamed("part", "lead_part").drop("lead")
        others = unsettled.join(coded, "same").join(earlier, (F.col("part") == F.col("lead_part")) & _near_lead(), "left_semi")
        edited = edited.union(others.select("same"))

        variants = variants.where(F.col("side") < _CODES).drop("codes", "words", "counts", *_BITMAP)
        earliest = variants.groupBy("key").agg(*(F.min(F.when(F.col("side") == s, at)).alias(f"first{s}") for s in (0, 1, 2)), F.min("same").alias("a"), F.max("same").alias("b"))
        other = F.when(F.col("side") == 0, F.col("first0")).when(F.col("side") == 1, F.col("first2")).otherwise(F.col("first1"))
        near = variants.join(earliest.where("a != b"), "key").where(other < at).select("same").union(edited).distinct()

        repeated = firsts.select("same", "first", "last").join(near.withColumn("near", F.lit(True)), "same", "left").where("near or first != last")
        gone = lines.select("same", "doc", "doc_id", "line").join(repeated, "same").where(F.col("near").isNotNull() | (F.col("first") != place))
        gone = gone.groupBy(F.col("doc").alias(doc)).agg(F.collect_set("line").alias(removed))
        gone = saved(gone, "repeated-lines")

    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains(removed, i)), "\n")
    return docs.join(gone, doc, "left").select(
        *(F.when(F.col(removed).isNull(), F.col("text")).otherwise(left).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != doc),
        F.coalesce(F.size(removed), F.lit(0)).alias("lines_removed"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already has."""
    return drop_repeated_lines(load(spark, folder, "documents").select("doc_id", "text"))
