"""One training table from several sources of labelled pictures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def picture_id(pixels: str) -> Column:
    """SHA-256 of byte values, one byte each, in lower-case hexadecimal."""
    digits = F.transform(pixels, lambda p: F.lpad(F.hex(p.cast("int")), 2, "0"))
    return F.sha2(F.unhex(F.array_join(digits, "")), 256)


def merge_pictures(sources: dict[str, DataFrame], held_out: DataFrame) -> DataFrame:
    """Every picture of ``sources`` once: picture_id, pixels, label, labels, n_<source> for each, status.

    Each source has ``pixels`` (784 byte values) and ``label``, both not null. ``status`` is ``disputed`` if the
    picture's rows carry different labels, else ``held_out`` if the picture is one of ``held_out``, else
    ``usable``. ``label`` is null for disputed pictures, and ``labels`` lists all. Repeated rows only raise the
    counts. Rows are combined before they are moved, so each task sends a picture once.
    """
    marked = [rows.select(F.col("pixels").cast("array<smallint>").alias("pixels"), F.col("label").cast("int").alias("label"), F.lit(name).alias("source")) for name, rows in sources.items()]
    rows = reduce(DataFrame.unionByName, marked).withColumn("picture_id", picture_id("pixels"))
    counts = [F.count_if(F.col("source") == name).alias(f"n_{name}") for name in sources]
    pictures = rows.groupBy("picture_id").agg(F.any_value("pixels").alias("pixels"), F.sort_array(F.collect_set("label")).alias("labels"), *counts)
    known = held_out.select(picture_id("pixels").alias("picture_id"), F.lit(True).alias("known")).distinct()
    status = F.when(F.size("labels") > 1, "disputed").when(F.col("known"), "held_out").otherwise("usable")
    return pictures.join(known, "picture_id", "left").select(
        "picture_id", "pixels", F.when(F.size("labels") == 1, F.col("labels")[0]).alias("label"), "labels", *(f"n_{name}" for name in sources), status.alias("status")
    )
