"""Encoding and decoding of one chunk file: a zip of ``.npy`` arrays.

A chunk holds ``images`` (unsigned 8-bit, N x H x W) and ``labels`` (numeric, N), and
optionally ``ids`` (64-bit sample ids, N). Arrays stored as pickled objects are never
loaded: unpickling runs code.
"""

from __future__ import annotations

import io
import zipfile

import numpy as np

# Reasons a chunk file yields no rows, in the order they are tested.
CHUNK_ERRORS = ("empty", "unreadable", "missing_array", "pickled", "bad_shape", "length_mismatch")


def _header(zf: zipfile.ZipFile, member: str):
    with zf.open(member) as f:
        version = np.lib.format.read_magic(f)
        if version == (1, 0):
            return np.lib.format.read_array_header_1_0(f)
        return np.lib.format.read_array_header_2_0(f)


def decode_chunk(content: bytes | None):
    """``(images, labels, ids, None)`` for a usable chunk, else ``(None, None, None, reason)``."""
    if content is None or len(content) == 0:
        return None, None, None, "empty"
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        names = {n[:-4] if n.endswith(".npy") else n: n for n in zf.namelist()}
    except Exception:
        return None, None, None, "unreadable"
    if "images" not in names or "labels" not in names:
        return None, None, None, "missing_array"
    try:
        headers = {k: _header(zf, names[k]) for k in ("images", "labels")}
    except Exception:
        return None, None, None, "unreadable"
    if any(np.dtype(h[2]).hasobject for h in headers.values()):
        return None, None, None, "pickled"
    img_shape, _, img_dtype = headers["images"]
    lab_shape, _, lab_dtype = headers["labels"]
    if len(img_shape) != 3 or np.dtype(img_dtype) != np.uint8:
        return None, None, None, "bad_shape"
    if len(lab_shape) != 1 or np.dtype(lab_dtype).kind not in "iuf":
        return None, None, None, "bad_shape"
    try:
        with zf.open(names["images"]) as f:
            images = np.lib.format.read_array(f, allow_pickle=False)
        with zf.open(names["labels"]) as f:
            labels = np.lib.format.read_array(f, allow_pickle=False)
        ids = None
        if "ids" in names:
            with zf.open(names["ids"]) as f:
                ids = np.lib.format.read_array(f, allow_pickle=False)
    except Exception:
        return None, None, None, "unreadable"
    if images.shape[0] != labels.shape[0]:
        return None, None, None, "length_mismatch"
    if ids is not None and (ids.ndim != 1 or ids.shape[0] != images.shape[0] or ids.dtype.kind not in "iu"):
        ids = None
    return images, labels, ids, None


def malformed_images(content: bytes) -> np.ndarray | None:
    """Which images the writer marked as stand-ins for malformed ones; None if it marked none."""
    with np.load(io.BytesIO(content), allow_pickle=False) as arrays:
        if "shape_ok" not in arrays.files:
            return None
        marks = arrays["shape_ok"]
    return ~marks if marks.dtype == bool and marks.ndim == 1 and not marks.all() else None


def whole_labels(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labels as 32-bit integers, fractions cut off, and which of them do not fit."""
    with np.errstate(invalid="ignore"):
        bad = ~((labels > -(2**31) - 1) & (labels < 2**31))
    return np.where(bad, 0, labels).astype(np.int64).astype(np.int32), bad


def encode_chunk(
    images: np.ndarray, labels: np.ndarray, ids: np.ndarray | None = None, shape_ok: np.ndarray | None = None
) -> bytes:
    """A compressed chunk file; every array is numeric, so nothing is pickled."""
    buf = io.BytesIO()
    arrays = {"images": np.ascontiguousarray(images, dtype=np.uint8), "labels": np.asarray(labels, dtype=np.int64)}
    if ids is not None:
        arrays["ids"] = np.asarray(ids, dtype=np.int64)
    if shape_ok is not None:
        arrays["shape_ok"] = np.asarray(shape_ok, dtype=bool)
    np.savez_compressed(buf, **arrays)
    return buf.getvalue()


def encode_rows(rows) -> bytes:
    """A chunk file of an Arrow table with ``sample_id, pixels, label``, in its order.

    Images that are not 28 x 28 byte values are stored as zeros, flagged false in a
    ``shape_ok`` array, and come back without pixels.
    """
    import pyarrow.compute as pc

    pixels = rows.column("pixels").combine_chunks()
    length = pc.fill_null(pc.list_value_length(pixels), 0).to_numpy(zero_copy_only=False)
    flat = pc.fill_null(pixels.flatten(), -1).to_numpy(zero_copy_only=False)
    whole = np.flatnonzero(length == 784)
    values = flat[(np.cumsum(length) - length)[whole, None] + np.arange(784)]
    sound = ((values >= 0) & (values <= 255)).all(axis=1)
    images = np.zeros((rows.num_rows, 28, 28), dtype=np.uint8)
    images[whole[sound]] = values[sound].reshape(-1, 28, 28)
    ok = np.zeros(rows.num_rows, dtype=bool)
    ok[whole[sound]] = True
    return encode_chunk(images, pc.fill_null(rows.column("label"), -1).to_numpy(), rows.column("sample_id").to_numpy(), ok)
