"""Sampling a corpus so that its tokens meet target shares by source, language and topic."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.storage import saved, spare, workspace
from inkwell.llm.words import buffers, word_hashes
from inkwell.session import ship_package
from inkwell.tables import load

TOPICS = 8
ROUNDS = 500  # of fitting at most
CLOSE = 1e-9  # fitting ends when no cell changes by more than this part of the sample


def with_vocabulary_topic(docs: DataFrame) -> DataFrame:
    """Add ``n_tokens``, the number of words, and ``topic``: the part of the vocabulary a text uses most.

    All words are dealt into TOPICS parts by their hash, and each distinct word of a text
    counts for its part. Texts with much the same words share a topic. This stands in where no
    topic labels exist. Null and empty texts have 0 tokens and topic 0.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_tokens", "topic")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                data, offsets = buffers(part.column("text"))
                hashes, starts = word_hashes(data, offsets)
                cuts = np.searchsorted(starts, offsets)
                topics = [int(np.bincount((np.unique(hashes[a:b]) % np.uint64(TOPICS)).astype(np.int64), minlength=TOPICS).argmax()) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.diff(cuts), pa.int64()), pa.array(map(str, topics), pa.string())], [*part.schema.names, "n_tokens", "topic"])

    return docs.mapInArrow(describe, docs.withColumns({"n_tokens": F.lit(0).cast("long"), "topic": F.lit("")}).schema)


def rake(tokens: np.ndarray, targets: list[np.ndarray], total: float, places: list[np.ndarray] | None = None) -> np.ndarray:
    """Token weights of all cells that meet the target shares of every dimension, by proportional fitting.

    ``tokens`` has one axis per dimension, or one entry per cell if ``places`` gives each cell's
    index in every dimension. Weights begin in proportion to it and are scaled to each dimension's
    targets in turn. No cell gets more than it has, so where targets ask for too much the result is
    the nearest that fitting reaches.
    """
    places = [p.ravel() for p in np.indices(tokens.shape)] if places is None else places
    most = tokens.ravel()
    weights = most * (total / max(most.sum(), 1))
    wanted = [np.where(np.bincount(p, most, len(t)) > 0, t, 0) for p, t in zip(places, targets)]
    for _ in range(ROUNDS):
        before = weights
        for place, want in zip(places, wanted):
            have = np.bincount(place, weights, len(want))
            factor = np.divide(want * total / max(want.sum(), 1e-300), have, out=np.zeros(len(want)), where=have > 0)
            weights = np.minimum(weights * factor[place], most)
        if np.abs(weights - before).max(initial=0) <= CLOSE * max(total, 1):
            break
    return weights.reshape(tokens.shape)


# What a column's values should hold: their tokens to a power, or shares by value.
Target = float | dict[str | None, float]


def _wanted(sizes: DataFrame, target: Target) -> DataFrame:
    """``sizes`` (value, tokens) with the share ``want`` of each value; the shares add up to 1."""
    if not isinstance(target, dict):
        want = F.pow("tokens", F.lit(target))
    else:
        if min(target.values(), default=0) < 0 or sum(target.values()) > 1 + 1e-9:
            raise ValueError("target shares are not negative and add up to 1 at most")
        given = F.lit(None).cast("double")
        for value, part in target.items():
            given = F.when(F.col("value") == ("" if value is None else f"={value}"), F.lit(float(part))).otherwise(given)
        sizes = sizes.withColumn("given", given)
        others = sizes.where("given is null").agg(F.sum("tokens")).first()[0] or 1.0
        want = F.coalesce("given", F.col("tokens") * (max(0.0, 1 - sum(target.values())) / others))
    sizes = sizes.select("value", want.alias("want"))
    whole = sizes.agg(F.sum("want")).first()[0] or 1.0
    return sizes.withColumn("want", F.col("want") / whole)


def _raked_on_driver(cells: DataFrame, targets: dict[str, Target], share: float) -> DataFrame:
    table = cells.toArrow()
    tokens = np.asarray(table["_n"], float)
    places, wants = [], []
    for c, target in targets.items():
        values = table[c].combine_chunks().dictionary_encode()
        places.append(np.asarray(values.indices))
        if isinstance(target, dict):
            by_value = {r.value: r.want for r in _wanted(cells.groupBy(F.col(c).alias("value")).agg(F.sum("_n").alias("tokens")), target).collect()}
            wants.append(np.array([by_value[v] for v in values.dictionary.to_pylist()]))
        else:
            sizes = np.bincount(places[-1], tokens) ** target
            wants.append(sizes / max(sizes.sum(), 1e-300))
    weights = rake(tokens, wants, share * tokens.sum(), places)
    kept = table.drop_columns("_n").append_column("_keep", pa.array(weights / tokens, pa.float64()))
    return F.broadcast(cells.sparkSession.createDataFrame(kept, cells.withColumn("_keep", F.lit(0.0)).drop("_n").schema))


def _raked_in_spark(cells: DataFrame, targets: dict[str, Target], share: float) -> DataFrame:
    """The same fitting with grouped sums and joins, for more cells than the driver should hold."""
    spark = cells.sparkSession
    total = share * cells.agg(F.sum("_n")).first()[0]
    now = cells.withColumn("_w", F.col("_n") * share)
    for c, target in targets.items():
        want = _wanted(cells.groupBy(F.col(c).alias("value")).agg(F.sum("_n").alias("tokens")), target)
        now = now.join(want.select(F.col("value").alias(c), (F.col("want") * total).alias(f"_want{c}")), c)
    with ExitStack() as last:
        now = last.enter_context(workspace(spark, "raking"))(now)
        for _ in range(ROUNDS):
            after = now.withColumn("_before", F.col("_w"))
            for c in targets:
                after = after.join(after.groupBy(c).agg(F.sum("_w").alias("_have")), c)
                after = after.withColumn("_w", F.when(F.col("_have") > 0, F.least(F.col("_w") * F.col(f"_want{c}") / F.col("_have"), "_n")).otherwise(0.0)).drop("_have")
            with ExitStack() as fresh:
                now = fresh.enter_context(workspace(spark, "raking"))(after.withColumn("_change", F.abs(F.col("_w") - F.col("_before"))).drop("_before"))
                change = now.agg(F.max("_change")).first()[0]
                now = now.drop("_change")
                last.close()
                last.push(fresh.pop_all())
            if change <= CLOSE * max(total, 1):
                break
        return saved(now.select(*targets, (F.col("_w") / F.col("_n")).alias("_keep")), "raked-cells")


def sample_to_targets(docs: DataFrame, targets: dict[str, Target], share: float = 0.5, seed: int = 1, driver_cells: int = 100_000) -> DataFrame:
    """Add ``probability`` and ``sampled`` to ``docs``, so that the sample meets target marginals.

    ``docs`` has ``n_tokens`` and the columns named in ``targets``. A column's target is a table of
    shares by value, such as ``{"en": 0.6, "de": 0.3}``, whose rest goes to the other values by
    their tokens; or a power, and the share of each value follows its tokens to that power. A power below 1
    raises small values. Null is a value like any other. Values that do not occur are left out, and a
    value with fewer tokens than its share asks for gives all it has. The sample has about ``share`` of all tokens. Every combination of values
    is a cell. Cells are raked to all marginals at once, and a document's probability is what its
    cell keeps. Up to ``driver_cells`` cells are raked on the driver, more of them in Spark, with
    the same result. The draw hangs on ``doc_id``, the text's length and ``seed`` alone, so a
    repeated task draws alike. Documents without tokens have probability ``share``.
    """
    keys = {spare(docs, f"_{i}"): F.coalesce(F.concat(F.lit("="), F.col(f"`{c}`").cast("string")), F.lit("")) for i, c in enumerate(targets)}
    by_key, keep = dict(zip(keys, targets.values())), spare(docs, "_keep")
    with workspace(docs.sparkSession, "mixture-cells") as save:
        cells = save(docs.where("n_tokens > 0").groupBy(*(v.alias(k) for k, v in keys.items())).agg(F.sum("n_tokens").cast("double").alias("_n")))
        table = (_raked_on_driver if cells.count() <= driver_cells else _raked_in_spark)(cells, by_key, share)
    joined = docs.drop("probability", "sampled").withColumns(keys).join(table.withColumnRenamed("_keep", keep), list(keys), "left")
    draw = F.pmod(F.xxhash64("doc_id", "n_tokens", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    chance = F.when(F.col("n_tokens") > 0, F.coalesce(keep, F.lit(0.0))).otherwise(F.lit(share))
    return joined.withColumn("probability", chance).withColumn("sampled", draw < F.col("probability")).drop(keep, *keys)


# Small sources and languages get more than their share; topics get nearly equal parts.
CORPUS_POWERS = {"source": 0.7, "lang": 0.7, "topic": 0.3}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of every document to be in a corpus of balanced sources, languages and topics, and the draw."""
    docs = with_vocabulary_topic(load(spark, folder, "documents").select("doc_id", "text", "source", "lang"))
    return sample_to_targets(docs.drop("text"), CORPUS_POWERS)
