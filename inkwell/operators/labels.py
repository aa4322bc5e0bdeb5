"""Labels that are probably wrong: every sample is classified by a model that never saw its picture.

The classifier is a ridge regression on random features of the picture. It is fitted in closed
form from sums over the rows, and such sums can be taken for every part of the data and then
combined without one of them, so a single pass gives a model for each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.pixels import PIXEL_MEAN
from inkwell.operators.ordering import dense_ordinal
from inkwell.operators.pictures import picture_id
from inkwell.session import job_folder, ship_package

PARTS = 4
FEATURES = 600
CLASSES = 10
RIDGE = 0.01  # penalty in units of the features' mean square


def features(batch: pa.RecordBatch) -> np.ndarray:
    """Random rectified projections of 784 pixels, and a constant."""
    pixels = batch.column("pixels").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    rng = np.random.default_rng(1)
    weights, bias = rng.normal(0, 1 / 14, (pixels.shape[1], FEATURES)), rng.normal(0, 0.3, FEATURES)
    return np.column_stack([np.maximum(0, (pixels / 255.0 - PIXEL_MEAN) @ weights + bias), np.ones(batch.num_rows)])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part, products of all features with each other and with the classes, one row per feature."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        x, parts = features(batch), np.asarray(batch.column("part"))
        both = np.column_stack([x, np.eye(CLASSES)[np.asarray(batch.column("label"))]])
        for part in np.unique(parts).tolist():
            mine = parts == part
            sums[part] = sums.get(part, 0) + x[mine].T @ both[mine]
    for part, total in sums.items():
        n = len(total)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * np.int32(total.shape[1])), pa.array(total.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(n, part, np.int32)), pa.array(np.arange(n, dtype=np.int32)), lists], ["part", "feature", "products"])


def find_wrong_labels(samples: DataFrame) -> DataFrame:
    """Each sample with the class that a model without its picture gives it: sample_id, label, prediction, suspect.

    ``samples`` are valid (784 pixels, labels 0..9); of each sample_id the earliest received row counts.
    Pictures are dealt to PARTS parts, equal ones to the same part, and a part is classified by the
    model of all others. ``suspect`` marks predictions that differ from the label. If all samples
    show one picture, or there is one sample only, predictions are null and nothing is suspect.
    """
    spark = samples.sparkSession
    ship_package(spark)
    first = samples.groupBy("sample_id").agg(F.min_by(F.struct("label", "pixels"), "received_at").alias("first"))
    rows = first.select("sample_id", F.col("first.label").cast("int").alias("label"), "first.pixels", picture_id("first.pixels").alias("picture"))
    folder = job_folder(spark, "label-check")
    rows.write.parquet(f"{folder}/samples")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/samples")
    # Numbered in order, so that two pictures are enough to have two parts.
    part = F.pmod("number", F.lit(PARTS)).cast("int").alias("part")
    rows = rows.join(dense_ordinal(rows, "picture", name="number"), "picture").select("sample_id", "label", "pixels", part)

    total = rows.select("part", "label", "pixels").mapInArrow(_sums, "part int, feature int, products array<double>")
    total = total.groupBy("part", "feature").agg(Summarizer.sum(array_to_vector("products")).alias("sum"))
    # PARTS x FEATURES rows of about FEATURES values, whatever the number of samples.
    sums = np.zeros((PARTS, FEATURES + 1, FEATURES + 1 + CLASSES))
    for r in total.select("part", "feature", vector_to_array("sum").alias("sum")).toLocalIterator():
        sums[r.part, r.feature] = r.sum
    models = {}
    for k in range(PARTS):
        others = sums.sum(axis=0) - sums[k]
        if others[-1, FEATURES] > 0.5:  # the constant's product with itself counts the rows
            products = others[:, : FEATURES + 1]
            models[k] = np.linalg.solve(products + RIDGE * np.trace(products) / len(products) * np.eye(len(products)), others[:, FEATURES + 1 :])
    known = spark.sparkContext.broadcast(models)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, parts = features(batch), np.asarray(batch.column("part"))
            found = np.full(batch.num_rows, -1, np.int32)
            for k, model in known.value.items():
                found[parts == k] = (x[parts == k] @ model).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("sample_id"), batch.column("label"), pa.array(found, mask=found < 0)], ["sample_id", "label", "prediction"])

    found = rows.mapInArrow(classify, "sample_id long, label int, prediction int")
    return found.withColumn("suspect", F.coalesce(F.col("prediction") != F.col("label"), F.lit(False)))
