"""Language identification with error-correcting output codes over binary n-gram classifiers."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.storage import spare, summed
from inkwell.llm.words import LOWER, buffers
from inkwell.session import ship_package
from inkwell.tables import load

GRAMS = 4096  # hashed n-gram classes
UNKNOWN = "und"
_PIECE = 1 << 20
# Letters in lower case; everything else in ASCII counts as a space.
_FOLDED = np.where((np.arange(256) >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint32)


def gram_shares(texts: pa.Array) -> np.ndarray:
    """Per text, the share of each class of three-byte sequences; zeros for texts that have none."""
    data, offsets = buffers(texts)
    counts = np.zeros((len(texts), GRAMS))
    for at in range(0, len(data), _PIECE):
        end = min(at + _PIECE + 2, len(data))
        x = _FOLDED[data[at:end]]
        if len(x) < 3:
            continue
        gram = (x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA6B) + x[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
        low, high = np.searchsorted(offsets, [at, end - 3], side="right") - 1
        row = np.repeat(np.arange(low, high + 1), np.diff(np.clip(offsets[low : high + 2], at, end - 2)))
        within = np.arange(at, end - 2) + 2 < offsets[row + 1]
        used = np.bincount((row[within] - low) * GRAMS + gram[within], minlength=(high + 1 - low) * GRAMS)
        counts[low : high + 1] += used.reshape(-1, GRAMS)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


@dataclass
class LanguageModel:
    """A codeword of bits per language, and for each bit a linear classifier on n-gram shares."""

    languages: list[str]
    code: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # n-gram classes x bits
    offset: np.ndarray  # bits
    trust: np.ndarray  # bits: weight of a wrong bit in decoding

    def predict(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per row of ``shares``: the nearest codeword's index, its probability, the lead over the next one, and its distance."""
        margin = shares @ self.weights + self.offset
        loss = np.logaddexp(0, -margin[:, None, :] * self.code[None]) @ self.trust
        p = np.exp(loss.min(axis=1, keepdims=True) - loss)
        p /= p.sum(axis=1, keepdims=True)
        best = p.argmax(axis=1)
        ranked = np.sort(p, axis=1)
        lead = ranked[:, -1] - ranked[:, -2] if p.shape[1] > 1 else ranked[:, -1]
        return best, ranked[:, -1], lead, loss.min(axis=1)


def codewords(languages: int) -> np.ndarray:
    """Codewords of -1 and 1: every split of up to five languages, else the farthest apart of random codes."""
    if languages <= 5:
        bits = [b for b in itertools.product((-1, 1), repeat=languages) if b[:1] == (1,) and -1 in b]
        return np.array(bits).reshape(len(bits), languages).T
    rng = np.random.default_rng(7)
    half = np.where(np.arange(languages) % 2, 1, -1)
    width = 10 * int(np.ceil(np.log2(languages)))
    codes = [np.stack([rng.permutation(half) for _ in range(width)], axis=1) for _ in range(50)]
    return max(codes, key=lambda c: (width - c @ c.T + 2 * width * np.eye(languages)).min())


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs`` (text, lang) with a language.

    One pass sums the n-gram shares of each language, so every document has the same weight
    and the driver gets one short row per language. The classifier of a bit weighs each n-gram by
    its log-odds between the languages on either side.
    """
    ship_package(docs.sparkSession)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                whole = np.rint(gram_shares(part.column("text")) * 1e6).astype(np.int64)  # integers add up alike in any order
                names = np.array(part.column("lang").to_pylist(), object)
                for name in set(names):
                    sums[name] = sums.get(name, 0) + whole[names == name].sum(axis=0)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))], ["lang", "grams"])

    parts = docs.where("lang is not null and text is not null").select("text", F.col("lang").cast("string")).mapInArrow(totals, "lang string, grams array<long>")
    parts = parts.select("lang", F.xxhash64("lang").alias("key"), "grams").persist()
    names = {r.key: r.lang for r in parts.select("key", "lang").distinct().collect()}
    rows = sorted((names[r.key], r.grams) for r in summed(parts, "key", "grams").collect())
    parts.unpersist()
    counts = np.array([g for _, g in rows], float).reshape(-1, GRAMS)
    seen = counts.sum(axis=1) > 0
    languages, counts = [n for (n, _), s in zip(rows, seen) if s], counts[seen]
    share = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    if code.size == 0:
        return LanguageModel(languages, np.ones((len(languages), 1)), np.zeros((GRAMS, 1)), np.ones(1), np.ones(1))
    side = lambda s: np.log(((code == s).T.astype(float) @ share) / (code == s).sum(axis=0)[:, None]).T
    weights = side(1) - side(-1)
    centre = share @ weights  # languages x bits: the margin of each language's average text
    high, low = (np.where(code == s, centre, s * np.inf).min(axis=0) if s == 1 else np.where(code == s, centre, -np.inf).max(axis=0) for s in (1, -1))
    gap = np.maximum(high - low, 1e-6)
    weights = weights * 8 / gap
    return LanguageModel(languages, code, weights, -(high + low) / 2 * 8 / gap, gap / gap.sum() * 4)


def identify_languages(docs: DataFrame, model: LanguageModel, lead: float = 0.2) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1), ``lang_ambiguous`` and ``lang_distance`` to ``docs``; all rows stay.

    Texts that are null or have no letter are ``und`` with score 0. ``lang_ambiguous`` marks
    texts whose two nearest codewords have probabilities within ``lead`` of each other, and
    ``und``. ``lang_distance`` is that to the nearest codeword, infinite for ``und``; text in none of
    the learned languages is far from all. Only ``text`` is read; columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    new = ("lang_pred", "lang_score", "lang_ambiguous", "lang_distance")
    docs = docs.drop(*new)
    lettered = spare(docs, "_letters")
    held = docs.sparkSession.sparkContext.broadcast(model)  # a few numbers per language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                letters = np.asarray(part.column(lettered).to_pylist(), bool)
                names = np.array([*held.value.languages, UNKNOWN], object)
                best, score, ahead, far = np.full(part.num_rows, -1), np.zeros(part.num_rows), np.zeros(part.num_rows), np.full(part.num_rows, np.inf)
                if held.value.languages and letters.any():
                    rows = np.flatnonzero(letters)
                    best[rows], score[rows], ahead[rows], far[rows] = held.value.predict(gram_shares(part.column("text").take(pa.array(rows))))
                keep = [c for c in part.schema.names if c != lettered]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(names[best].tolist(), pa.string()), pa.array(score), pa.array(ahead < lead), pa.array(far)], [*keep, *new])

    with_letters = docs.withColumn(lettered, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return with_letters.mapInArrow(predict, docs.withColumns({new[0]: F.lit(""), new[1]: F.lit(0.0), new[2]: F.lit(True), new[3]: F.lit(0.0)}).schema)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` folds, by the CRC-32 of its key's digits; null keys are in none."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the two thirds that are not held out."""
    docs = load(spark, folder, "documents")
    model = fit_language_model(docs.where(~in_fold("doc_id", 3, 1)))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous"))
