"""Document quality from random-indexing word vectors and a small calibrated network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.language import in_fold
from inkwell.llm.storage import saved, summed
from inkwell.llm.words import PUNCTUATED, buffers, lists, word_hashes
from inkwell.session import ship_package
from inkwell.tables import load

CLASSES = 8192  # hashed word classes
WIDTH = 32  # length of a word vector
FEATURES = WIDTH + 2  # of a document
MARKS = 4  # non-zero places of an index vector
_ROWS = 64  # word vectors that travel together
_rng = np.random.default_rng(11)
# The index vector of each word class: a few places with a sign.
_PLACES = _rng.integers(0, WIDTH, (CLASSES, MARKS))
_SIGNS = _rng.choice([-1.0, 1.0], (CLASSES, MARKS))


def _classes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Class of every word and punctuation run, and where each text's begin."""
    data, offsets = buffers(texts)
    hashes, starts = word_hashes(data, offsets, PUNCTUATED, cased=True)
    return (hashes % np.uint64(CLASSES)).astype(np.int64), np.searchsorted(starts, offsets)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector per word class: the sum of the index vectors of its neighbours in all texts of ``docs``.

    Every task adds up its own documents in whole numbers and Spark sums the results, so
    any order gives the same vectors. The driver gets CLASSES x WIDTH numbers.
    """
    ship_package(docs.sparkSession)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CLASSES * WIDTH)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                words, cuts = _classes(batch.column("text").slice(at, 512))
                for a in range(0, len(words), 1 << 18):
                    left, right = words[a : a + (1 << 18)], words[a + 1 : a + (1 << 18) + 1]
                    left = left[: len(right)]
                    same = np.ones(len(right), bool)
                    edges = cuts[(cuts > a) & (cuts <= a + len(right))] - a - 1
                    same[edges] = False  # the last word of a text and the first of the next
                    left, right = left[same], right[same]
                    for x, y in ((left, right), (right, left)):
                        for k in range(MARKS):
                            sums += np.bincount(x * WIDTH + _PLACES[y, k], weights=_SIGNS[y, k], minlength=len(sums))
        blocks = sums.astype(np.int64).reshape(-1, _ROWS * WIDTH)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), lists(list(blocks), pa.int64())], ["block", "sums"])

    rows = summed(docs.select("text").mapInArrow(neighbours, "block long, sums array<long>"), "block", "sums").collect()
    vectors = np.zeros((CLASSES // _ROWS, _ROWS * WIDTH))
    for r in rows:
        vectors[r.block] = r.sums
    vectors = vectors.reshape(CLASSES, WIDTH)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return vectors.astype(np.float32)


def pooled(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """Replace ``text`` in ``docs`` by ``vector``: the mean of its word vectors, the share of words that repeat the one before, and its length on a log scale."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)  # 1 MB

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                words, cuts = _classes(part.column("text"))
                sums = np.zeros((part.num_rows, FEATURES), np.float32)
                for a in range(0, len(words), 1 << 18):
                    chunk = shared.value[words[a : a + (1 << 18)]]
                    inner = np.clip(cuts, a, a + len(chunk)) - a
                    rows = np.flatnonzero(np.diff(inner))
                    sums[rows, :WIDTH] += np.add.reduceat(chunk, inner[rows], axis=0)
                again = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])))
                n = np.diff(cuts)
                sums[:, WIDTH] = np.diff(again[cuts])
                sums /= np.maximum(n, 1)[:, None]
                sums[:, WIDTH + 1] = np.log1p(n)
                keep = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), lists(list(sums), pa.float32())], [*keep, "vector"])

    rest = [c for c in docs.columns if c != "text"]
    docs = docs.select(*rest, "text")
    return docs.mapInArrow(pool, docs.select(*rest, F.array(F.lit(0.0).cast("float")).alias("vector")).schema)


@dataclass
class QualityNetwork:
    """One hidden layer, a sigmoid, and a temperature that makes its scores probabilities."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.spread @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def fit_network(x: np.ndarray, y: np.ndarray, units: int = 24, steps: int = 1500) -> QualityNetwork:
    """Fit on four fifths of the rows with Adam; the last fifth sets the temperature."""
    rng = np.random.default_rng(5)
    if not len(y) or y.min() == y.max():  # nothing to tell apart: the score is the share of ones
        share = (y.sum() + 1) / (len(y) + 2)
        return QualityNetwork(np.zeros(FEATURES), np.ones(FEATURES), np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
    order = rng.permutation(len(y))
    cut = max(1, len(y) * 4 // 5)
    fit, rest = order[:cut], order[cut:]
    mean, spread = x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-6
    net = QualityNetwork(mean, spread, rng.normal(0, 0.3, (x.shape[1], units)), np.zeros(units), rng.normal(0, 0.3, units), 0.0)
    a, t = (x[fit] - mean) / spread, y[fit].astype(float)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (net.hidden, net.hidden_bias, net.out, np.zeros(1))]
    for step in range(1, steps + 1):
        some = rng.integers(0, len(t), min(len(t), 512))
        h = np.tanh(a[some] @ net.hidden + net.hidden_bias)
        error = (1 / (1 + np.exp(-np.clip(h @ net.out + net.out_bias, -50, 50))) - t[some]) / len(some)
        back = error[:, None] * net.out * (1 - h * h)
        grads = (a[some].T @ back + 1e-4 * net.hidden, back.sum(axis=0), h.T @ error + 1e-4 * net.out, np.array([error.sum()]))
        moves = []
        for s, g in zip(state, grads):
            s[0] = 0.9 * s[0] + 0.1 * g
            s[1] = 0.999 * s[1] + 0.001 * g * g
            moves.append(0.01 * (s[0] / (1 - 0.9**step)) / (np.sqrt(s[1] / (1 - 0.999**step)) + 1e-8))
        net.hidden -= moves[0]
        net.hidden_bias -= moves[1]
        net.out -= moves[2]
        net.out_bias -= float(moves[3][0])
    if len(rest):
        z, t = net.logits(x[rest]), y[rest]
        loss = lambda temperature: np.logaddexp(0, np.where(t == 1, -z, z) / temperature).mean()
        net.temperature = float(min(np.geomspace(0.5, 20, 60), key=loss))
    return net


def score_quality(vectors: DataFrame, labelled: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Add ``score`` (0 to 1) to ``vectors`` (``vector`` and any columns), learned from ``labelled`` (vector, quality).

    At most ``max_labelled`` labelled rows are fitted on, taken by the hash of their vector;
    labels other than 0 and 1 are left out. Every row is scored, texts without words too.
    """
    labelled = labelled.where("quality in (0, 1)").withColumn("place", F.xxhash64("vector", "quality"))
    # Rows beyond a hash that leaves a few more than needed stay where they are, so the driver's share does not grow.
    part = min(1.0, (max_labelled + 6 * max_labelled**0.5) / max(1, labelled.count()))
    near = labelled.where(F.col("place") <= int(part * (2**64 - 2**12)) - 2**63)
    sample = near.orderBy("place").limit(max_labelled).select("vector", "quality").toPandas()
    x = np.stack(sample.vector.to_numpy()) if len(sample) else np.zeros((0, FEATURES))
    shared = vectors.sparkSession.sparkContext.broadcast(fit_network(x.astype(float), sample.quality.to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column("vector").flatten()).reshape(batch.num_rows, -1)
            keep = [c for c in batch.schema.names if c != "vector"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(shared.value.score(x.astype(float)))], [*keep, "score"])

    rest = [c for c in vectors.columns if c not in ("vector", "score")]
    vectors = vectors.select(*rest, "vector")
    return vectors.mapInArrow(score, vectors.select(*rest, F.lit(0.0).alias("score")).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of the four fifths that are not held out."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    vectors = saved(pooled(docs, word_vectors(docs)), "document-vectors")
    labels = load(spark, folder, "labels").where(~in_fold("doc_id", 5, 0)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    scored = score_quality(vectors, vectors.join(labels, "doc_id"))
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
