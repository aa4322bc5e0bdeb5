"""Spelling variants: words one letter apart, each led back to the form that most texts use.

The vocabulary is held as bit sets, one per position and letter, with a bit per word. Reading a
word letter by letter, a few operations on whole sets keep track of the words that agree so far
and of those that differ by one letter, which from then on are read one position earlier or later.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.storage import saved, workspace
from inkwell.session import ship_package

TILE = 2048  # words in one set of bits
CELLS = 1 << 16  # letters of one tile; tiles of long words hold fewer words
PARTS = 3  # places where two words may differ, as parts of a word
HELD = 1 << 20  # distinct words that a task counts before it passes them on

LETTERS = "A-Za-zÀ-ÿ"
LOWER = {c: c + 32 for c in range(65, 91)}  # A-Z only


def lower_ascii(word: str) -> str:
    return word.lower() if word.isascii() else word.translate(LOWER)


def word_counts(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Words of ``shortest`` letters or more in the column ``text`` that occur ``least`` times: word, n.

    A word is a longest run of Latin letters (to U+00FF), with A-Z lower-cased. Null and empty
    texts have none. Repeated rows count each time.
    """
    ship_package(docs.sparkSession)
    word = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(map(lower_ascii, found), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(word.findall(text.as_py() or ""))
                if len(found) >= HELD:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letters_of(words: pa.Array, width: int) -> np.ndarray:
    """The code points of each word in a row of ``width`` values, filled up with 0."""
    flat = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    sizes = np.asarray(pa.compute.utf8_length(words))
    table = np.zeros((len(sizes), width), np.uint32)
    table[np.arange(width) < sizes[:, None]] = flat
    return table


def one_apart(indexed: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``asked``, row of ``indexed``) that differ by one inserted, deleted or replaced letter.

    Both are tables from ``letters_of`` of the same width, with two columns of zeros at the end.
    """
    alphabet, known = np.unique(indexed, return_inverse=True)
    known = known.reshape(indexed.shape)
    place = np.searchsorted(alphabet, asked)
    place[place == len(alphabet)] = 0
    place[alphabet[place] != asked] = len(alphabet)  # a letter that no indexed word has
    words = -(-len(indexed) // 64)

    def sets(position: int) -> np.ndarray:
        """For each letter, the indexed words that have it at ``position``."""
        bits = np.zeros((len(alphabet) + 1, words * 64), bool)
        if position >= 0:
            bits[known[:, position], np.arange(len(indexed))] = True
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    equal = np.full((len(asked), words), ~np.uint64(0))
    replaced, without, longer = (np.zeros_like(equal) for _ in range(3))
    before, here, after = sets(-1), sets(0), sets(1)
    for i in range(indexed.shape[1] - 1):
        letter = place[:, i]
        same = here[letter]
        # A word one letter shorter lacks this letter or an earlier one and is read one position back;
        # a longer one has one letter more before this letter and is read one position ahead.
        without = without & before[letter] | equal
        longer = (longer | equal) & after[letter]
        replaced = replaced & same | equal & ~same
        equal &= same
        if i + 2 < indexed.shape[1]:
            before, here, after = here, after, sets(i + 2)
    near = (replaced | without | longer) & ~equal
    row, word = np.nonzero(near)
    bit, at = np.nonzero((near[row, word][:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1))
    row, column = row[bit], word[bit] * 64 + at
    inside = column < len(indexed)
    return row[inside], column[inside]


def _whole_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables that hold all rows of their keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(key))
        start = int(np.searchsorted(keys, keys[-1]))
        if held and (start or keys[-1] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)])
        held.append(batch.slice(start))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words, each from the one key that stands for the place where the two part."""
    for table in _whole_keys(batches, "key"):
        keys = np.asarray(table["key"])
        again = keys[1:] == keys[:-1]
        table = table.filter(pa.array(np.append(again, False) | np.append(False, again))).combine_chunks()
        if not table.num_rows:
            continue
        keys, span, part = (np.asarray(table[c]) for c in ("key", "span", "part"))
        words = table["word"].combine_chunks()
        sizes = np.asarray(pc.utf8_length(words))
        at = 0
        while at < len(keys):
            end = min(at + TILE, len(keys))
            while end > at + 64 and (end - at) * int(sizes[at:end].max()) > CELLS:
                end = at + (end - at) // 2
            # Keys are sorted: only rows from the tile's first key to its last can match.
            first, last = np.searchsorted(keys, keys[at]), np.searchsorted(keys, keys[end - 1], side="right")
            for start in range(first, last, end - at):
                stop = min(start + end - at, last)
                width = int(max(sizes[at:end].max(), sizes[start:stop].max())) + 2
                indexed, asked = letters_of(words[at:end], width), letters_of(words[start:stop], width)
                a, b = one_apart(indexed, asked)
                common = (asked[a] != indexed[b]).argmax(axis=1)
                a, b = a + start, b + at
                begin, close = part[a] * span[a] // PARTS, (part[a] + 1) * span[a] // PARTS
                here = (keys[a] == keys[b]) & (span[a] == span[b]) & (part[a] == part[b]) & (np.maximum(sizes[a], sizes[b]) == span[a])
                here &= (common >= begin) & (common < close)
                one, other = table.take(pa.array(a[here])), table.take(pa.array(b[here]))
                yield from pa.table([one["word"], one["n"], other["word"], other["n"]], ["word", "n", "near", "near_n"]).to_batches()
            at = end


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Both directions of every pair of words (word, n) that are one letter apart: word, n, near, near_n.

    ``word`` is unique and not null. Two near words agree before and after the place
    where they part. That place lies in one of PARTS parts of the longer word, and the letters outside of
    the part make a key. Only words that share a key are compared, so a task never needs the whole vocabulary.
    """
    ship_package(vocabulary.sparkSession)
    slots = vocabulary.select("word", "n", F.explode(F.sequence(F.lit(0), F.lit(2 * PARTS - 1))).alias("slot"))
    placed = slots.select("word", "n", F.expr(f"int(length(word) + slot div {PARTS})").alias("span"), F.expr(f"slot % {PARTS}").alias("part"))
    outside = F.expr(f"xxhash64(span, part, left(word, int(part * span div {PARTS})), right(word, int(span - (part + 1) * span div {PARTS})))")
    keyed = placed.withColumn("key", outside)
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, "word string, n long, near string, near_n long")


def spelling_variants(vocabulary: DataFrame, ratio: int = 10) -> DataFrame:
    """Lead each word of ``vocabulary`` (word, n) back to its usual form: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent word one letter away, if it is at least ``ratio`` (2 or more) times as frequent
    as the word; of equals, the first in code-point order. ``root`` is where the forms end, the word itself if it
    has none. ``n_near`` counts all words one letter away. Rows of the same word are added up; null words are left out.
    """
    with workspace(vocabulary.sparkSession, "spelling") as save:
        words = save(vocabulary.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
        best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
        near = near_words(words).groupBy("word").agg(F.count("near").alias("n_near"), best.alias("best"))
        usual = -F.col("best.less") >= ratio * F.col("n")
        found = words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("best.form")).alias("form"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        )
        found = save(found)
        roots = found.where("form is not null").select("word", F.col("form").alias("root"))
        # Each form is ``ratio`` times as frequent as the one before, so chains are short; every join doubles the steps taken.
        top = words.agg(F.max("n")).first()[0] or 1
        steps = 1
        while ratio**steps < top:
            onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
            roots = save(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
            steps *= 2
        result = found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
        return saved(result, "spelling-variants")
