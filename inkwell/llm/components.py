"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm.storage import saved, workspace


def _nearest(edges: DataFrame) -> DataFrame:
    """Per node ``u``, the smallest of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def _hung_lower(edges: DataFrame) -> DataFrame:
    """One round: every node hangs its larger neighbours, then its smaller ones, under the smallest node it sees."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = both.join(_nearest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    large = large.where("u != v").distinct()
    hung = F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))
    small = large.join(_nearest(large), "u").select(F.explode(hung).alias("e"))
    return small.select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (BIGINT ``u``, ``v``) with the smallest node it is connected to.

    Repeats one round until the edges form stars. A round is made of grouped minima and joins, so a node with very many neighbours is pre-aggregated and its join can be split.
    Rounds grow with the logarithm of the longest path. Self-loops and repeated edges do no
    harm. Returns ``node``, ``root``; nodes without an edge to another node are absent.
    """
    with workspace(edges.sparkSession, "components") as save:
        edges = save(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
        before = None
        while True:
            edges = save(_hung_lower(edges))
            now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
            if now == before:
                return saved(edges.select(F.col("u").alias("node"), F.col("v").alias("root")), "components")
            before = now
