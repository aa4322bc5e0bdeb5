"""Exact histogram of encoded document lengths, and what every context limit keeps of a corpus."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from inkwell.session import ship_package
from inkwell.tables import load

# How byte-level BPE vocabularies of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_counts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``n_tokens`` to ``docs``: the length of each whole text under a vocabulary of BPE ranks.

    ``ranks``: the content of a ``.tiktoken`` file, a base64 token and its rank per line. Null
    texts have 0 tokens. Strings of special tokens are ordinary text.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # under 1 MB

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        for batch in batches:
            lengths = np.array([len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column("text")], np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths)], [*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(count, docs.withColumn("n_tokens", F.lit(0).cast("long")).schema)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """What each context limit keeps, from a column ``n_tokens``: one row per length that occurs.

    ``documents`` have exactly that length and ``longer`` have more. ``total_tokens`` is the
    length of all documents, ``kept_tokens`` what remains when each is cut at the limit, and
    ``share_whole`` the share of documents that fit, so quantiles can be read off. Rows are
    aggregated before anything is ordered; the running sums see one row per length.
    """
    counts = lengths.groupBy(F.col("n_tokens").alias("context_limit")).agg(F.count("*").alias("documents"))
    above = W.orderBy(F.desc("context_limit")).rowsBetween(W.unboundedPreceding, -1)
    all_rows = W.orderBy(F.desc("context_limit")).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    tokens = F.col("context_limit") * F.col("documents")
    summed = counts.select(
        "context_limit",
        "documents",
        F.coalesce(F.sum("documents").over(above), F.lit(0)).alias("longer"),
        F.coalesce(F.sum(tokens).over(above), F.lit(0)).alias("_longer_tokens"),
        F.sum(tokens).over(all_rows).alias("total_tokens"),
        F.sum("documents").over(all_rows).alias("_all"),
    )
    return summed.select(
        "context_limit",
        "documents",
        "longer",
        "total_tokens",
        (F.col("total_tokens") - F.col("_longer_tokens") + F.col("longer") * F.col("context_limit")).alias("kept_tokens"),
        (1 - F.col("longer") / F.col("_all")).alias("share_whole"),
    )


def length_quantiles(histogram: DataFrame, shares: list[float]) -> DataFrame:
    """For each share, the smallest context limit within which at least that share of documents fits."""
    asked = histogram.sparkSession.createDataFrame([(float(s),) for s in shares], "share double")
    return asked.join(histogram, F.col("share_whole") >= F.col("share") - 1e-12).groupBy("share").agg(F.min("context_limit").alias("context_limit"))


def kept_at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """What any context limits keep: context_limit, longer, total_tokens, kept_tokens, share_whole.

    A limit need not be the length of a document. It is answered from ``length_histogram``: longer
    documents give as many tokens as the limit, all others their whole length. Without documents
    a limit keeps nothing of nothing, and ``share_whole`` is null.
    """
    limit, n = F.col("context_limit"), F.col("documents")
    total = lambda x: F.coalesce(F.sum(x), F.lit(0))
    answers = [
        F.struct(
            F.lit(int(m)).cast("long").alias("context_limit"),
            total(F.when(limit > m, n)).alias("longer"),
            total(limit * n).alias("total_tokens"),
            total(F.least(limit, F.lit(int(m))) * n).alias("kept_tokens"),
            (total(F.when(limit <= m, n)) / F.nullif(total(n), F.lit(0))).alias("share_whole"),
        )
        for m in sorted(set(limits))
    ]
    return histogram.agg(F.array(*answers).alias("answers")).select(F.inline("answers"))


def token_length_report(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Length histogram of all documents; ``vocabulary`` defaults to the 50k BPE ranks in TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(vocabulary, "rb") as f:
        ranks = f.read()
    return length_histogram(token_counts(load(spark, folder, "documents").select("text"), ranks).select("n_tokens"))
