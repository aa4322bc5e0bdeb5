"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long string of bits, one for the side of each of many random
planes, and keeps the strings sorted. A query finds the longest prefixes it shares in all
trees, then shortens the prefix in all trees at once, until enough vectors share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from inkwell.llm.storage import by_key
from inkwell.session import ship_package
from inkwell.tables import load

TREES = 32
BITS = 32  # length of a hash string
SHARD = 8192  # vectors that one forest indexes
QUERIES = 4096  # queries that search a forest at once


def _strings(x: np.ndarray) -> np.ndarray:
    """Hash strings as whole numbers, trees x vectors."""
    rng = np.random.default_rng(3)
    place = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
    return np.stack([((x @ rng.normal(size=(x.shape[1], BITS)) > 0) * place).sum(axis=1, dtype=np.uint64) for _ in range(TREES)])


def _scaled(x: np.ndarray, axis: int | None) -> np.ndarray:
    """Vectors divided by the largest length (``axis`` None) or each by its own (1), however large their values."""
    x = x / np.abs(x).max(axis=axis, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True).max(axis=axis, keepdims=True)


class PrefixForest:
    """Sorted hash strings of some vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray) -> None:
        strings = _strings(vectors)
        self.size = len(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """Per query, the positions of the vectors that share its longest prefixes.

        The prefix has one length in all trees: the longest at which the trees together hold
        at least ``enough`` vectors, counted once per tree. Length 0 holds all.
        """
        strings = _strings(queries)
        low = np.zeros((TREES, len(queries)), np.int64)
        high = np.full_like(low, self.size)
        deeper = np.ones(len(queries), bool)
        for length in range(1, BITS + 1):  # all queries go down together; each stops at its own length
            rest = np.uint64((1 << (BITS - length)) - 1)
            first, last = strings & ~rest, strings | rest
            a = np.stack([np.searchsorted(s, f) for s, f in zip(self.sorted, first)])
            b = np.stack([np.searchsorted(s, f, side="right") for s, f in zip(self.sorted, last)])
            deeper &= (b - a).sum(axis=0) >= enough
            if not deeper.any():
                break
            low[:, deeper], high[:, deeper] = a[:, deeper], b[:, deeper]
        for q in range(len(queries)):
            found = np.zeros(self.size, bool)
            for tree in range(TREES):
                found[self.order[tree, low[tree, q] : high[tree, q]]] = True
            yield np.flatnonzero(found)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, effort: float = 1.2) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``. A query's own id is no
    candidate; ties go to the smaller id. Null, zero and non-finite vectors take no part,
    nor do vectors whose length is not the commonest one. An id counts once, with its smallest vector.

    Vectors are spread over shards by the hash of their id, each with its own forest, and the
    queries visit every shard in blocks. ``effort`` is how many entries a search takes from a
    shard's trees for each vector in it. More finds more. Scores are exact and in double precision.
    """
    ship_package(vectors.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        kept = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id is not null and embedding is not null")
        proper = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
        return kept.where(proper).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    vectors, queries = usable(vectors), usable(queries)
    sizes = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    width, count = sizes[0] if sizes else (0, 0)
    vectors, queries = (d.where(F.size("embedding") == width) for d in (vectors, queries))
    shards, blocks = -(-count // SHARD) or 1, -(-queries.count() // QUERIES) or 1
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    both = vectors.select(part(shards).alias("shard"), every(blocks).alias("block"), F.lit(False).alias("asks"), "vec_id", "embedding").union(
        queries.select(every(shards).alias("shard"), part(blocks).alias("block"), F.lit(True).alias("asks"), "vec_id", "embedding")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches, ["shard", "block"]):
            asks, ids = np.asarray(group.column("asks").to_pylist(), bool), np.asarray(group.column("vec_id"))
            x = np.asarray(group.column("embedding").combine_chunks().flatten()).reshape(len(ids), -1)
            if asks.all() or not asks.any():
                continue
            base, base_ids, asked, asked_ids = x[~asks], ids[~asks], x[asks], ids[asks]
            base_unit, asked_unit = _scaled(base, None), _scaled(asked, 1)
            # One more dimension gives all vectors the same length, so that angles rank as inner products do.
            lifted = np.column_stack([base_unit, np.sqrt(np.maximum(0, 1 - (base_unit**2).sum(axis=1)))])
            forest = PrefixForest(lifted)
            single, asked_single = base_unit.astype(np.float32), asked_unit.astype(np.float32)
            # Between vectors of at most length 1, single precision is off by no more than this.
            off = (base.shape[1] + 4) * 2.0**-23
            rows = []
            for i, found in enumerate(forest.candidates(np.column_stack([asked_unit, np.zeros(len(asked))]), int(effort * len(base)) + k)):
                found = found[base_ids[found] != asked_ids[i]]
                if len(found) > k:  # keep what may be among the k largest once it is computed exactly
                    near = single[found] @ asked_single[i]
                    found = found[near >= np.partition(near, -k)[-k] - 2 * off]
                score = (base[found] * asked[i]).sum(axis=1)
                best = np.lexsort((base_ids[found], -score))[:k]
                rows.append((np.full(len(best), asked_ids[i]), base_ids[found][best], score[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["query_id", "vec_id", "score"])

    found = both.repartition("shard", "block").sortWithinPartitions("shard", "block").mapInArrow(search, "query_id long, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = load(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
