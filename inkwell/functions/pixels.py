"""Column expressions over raw and prepared samples.

Everything here is a built-in Spark expression, so it runs in the JVM, next to the
Parquet scan, without moving rows into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed normalisation constants of the training data: the mean and standard deviation
# of scaled pixel values. They are not refitted to the data.
PIXEL_MEAN = 0.1307
PIXEL_STD = 0.3081

IMAGE_HEIGHT = 28
IMAGE_WIDTH = 28
N_CLASSES = 10

# Reasons a sample is unusable, in the order they are tested.
REJECT_REASONS = ("null_pixels", "null_label", "label_range", "length_mismatch", "pixel_range", "shape")


def _in_byte_range(v: Column) -> Column:
    return v.isNotNull() & (v >= 0) & (v <= 255)


def reject_reason(
    pixels: str = "pixels", label: str = "label", height: str = "height", width: str = "width"
) -> Column:
    """The first reason a sample cannot be used, or null for a usable sample."""
    px, lab, h, w = F.col(pixels), F.col(label), F.col(height), F.col(width)
    return (
        F.when(px.isNull(), F.lit("null_pixels"))
        .when(lab.isNull(), F.lit("null_label"))
        .when((lab < 0) | (lab > N_CLASSES - 1), F.lit("label_range"))
        .when(F.size(px) != h.cast("bigint") * w.cast("bigint"), F.lit("length_mismatch"))
        .when(~F.forall(px, _in_byte_range), F.lit("pixel_range"))
        .when((h != IMAGE_HEIGHT) | (w != IMAGE_WIDTH), F.lit("shape"))
    )


def is_valid(**columns: str) -> Column:
    """True for a well-formed 28 x 28 image with values 0..255 and a label 0..9."""
    return reject_reason(**columns).isNull()


def scaled(pixels: str = "pixels") -> Column:
    """Pixels 0..255 as single-precision floats in [0, 1]."""
    return F.transform(F.col(pixels), lambda p: (p / F.lit(255.0)).cast("float"))


def normalized(pixels: str = "pixels") -> Column:
    """Scaled pixels standardised with the fixed mean and deviation, as floats."""
    return F.transform(
        F.col(pixels),
        lambda p: ((p / F.lit(255.0) - F.lit(PIXEL_MEAN)) / F.lit(PIXEL_STD)).cast("float"),
    )


def ink(pixels: str = "pixels") -> Column:
    """Total ink of an image: the sum of its pixel values, as a BIGINT."""
    return F.aggregate(F.col(pixels), F.lit(0).cast("bigint"), lambda acc, p: acc + p.cast("bigint"))


def predicted_class(logits: str = "logits") -> Column:
    """0-based index of the first largest logit; null when any logit is NaN.

    ``array_max`` orders NaN above every number, so NaN rows are caught first.
    """
    z = F.col(logits)
    return F.when(F.exists(z, lambda v: F.isnan(v)), F.lit(None).cast("int")).otherwise(
        (F.array_position(z, F.array_max(z)) - 1).cast("int")
    )


def cross_entropy(logits: str = "logits", label: str = "label") -> Column:
    """Softmax cross-entropy of one row, ln(sum exp z) - z[label], without overflow.

    Null when any logit is not finite, so that a mean over rows becomes null too.
    """
    z = F.col(logits)
    m = F.array_max(z).cast("double")
    lse = m + F.log(F.aggregate(z, F.lit(0.0).cast("double"), lambda acc, v: acc + F.exp(v.cast("double") - m)))
    finite = F.forall(z, lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return F.when(finite, lse - F.element_at(z, F.col(label) + 1).cast("double"))


def all_finite(values: str = "values") -> Column:
    return F.forall(F.col(values), lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
