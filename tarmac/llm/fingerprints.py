"""Fingerprints of texts from closed syncmers, and how alike two fingerprints are.

A stretch of ``SPAN`` bytes is a closed syncmer if the smallest hash among its
inner stretches of ``INNER`` bytes lies at its first or last place (Edgar,
2021). The stretch alone decides that, whatever surrounds it, so a passage
yields the same anchors in every text that holds it. A fingerprint keeps each
anchor whose hash lies below ``BOUND``, one in 32 and so about one for every
128 bytes, and at least the ``ANCHORS`` anchors with the smallest hashes: an
even sample that grows with the text. Anchors are kept with their places. Two
fingerprints are compared by the anchors that they share in the same order.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tarmac.llm.words import gram_hashes, mix, sequence_hash, text_blocks

SPAN = 12
INNER = 5
ANCHORS = 64
BOUND = 1 << 27
ROWS = 500

_ANCHOR = np.dtype([("mark", "<u4"), ("place", "<u4")])


def syncmers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the closed syncmers of a run of bytes."""
    if len(data) < SPAN:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = mix(data.astype(np.uint64))
    inner = gram_hashes(codes, INNER)
    n = len(data) - SPAN + 1
    least = inner[:n].copy()
    for i in range(1, SPAN - INNER + 1):
        np.minimum(least, inner[i : i + n], out=least)
    at = np.flatnonzero((inner[:n] == least) | (inner[SPAN - INNER : SPAN - INNER + n] == least))
    hashes = np.full(len(at), SPAN, np.uint64)
    for i in range(0, SPAN - INNER + 1, INNER):  # inner stretches that tile the span, and its last one
        hashes = mix(hashes + inner[at + i])
    return mix(hashes + inner[at + SPAN - INNER]), at


def text_fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text; equal texts have equal ones, and a null counts as empty.

    A text without syncmers, which is a few words at most, is one anchor.
    """
    out = []
    for _, block in text_blocks(texts):
        data = np.frombuffer(b"".join(block), np.uint8)
        hashes, at = syncmers(data)
        ends = np.cumsum([len(raw) for raw in block])
        for raw, end in zip(block, ends):
            first, last = np.searchsorted(at, (end - len(raw), end - SPAN + 1))
            marks, places = np.unique(hashes[first:last] >> np.uint64(32), return_index=True)
            kept = max(np.searchsorted(marks, BOUND), min(len(marks), ANCHORS))
            anchors = np.zeros(kept or min(1, len(raw)), _ANCHOR)
            if len(marks):
                anchors["mark"] = marks[:kept]
                anchors["place"] = at[first:last][places[:kept]] - (end - len(raw))
            elif len(raw):
                anchors["mark"] = sequence_hash(mix(np.frombuffer(raw, np.uint8).astype(np.uint64))) >> np.uint64(32)
            out.append(base64.b64encode(anchors.tobytes()).decode())
    return out


def _in_order(places: list[int]) -> int:
    """The most places that can be picked so that they rise."""
    tails: list[int] = []
    for place in places:
        k = bisect_left(tails, place)
        tails[k : k + 1] = [place]
    return len(tails)


def _complete_to(anchors: np.ndarray) -> int:
    """The greatest mark up to which a fingerprint holds all anchors of its text."""
    return max(BOUND - 1, int(anchors["mark"][-1])) if len(anchors) >= ANCHORS else 1 << 32


def alike(one: str, other: str) -> float:
    """The share of two texts that agrees, from 0 to 1, estimated from their fingerprints.

    Two empty texts agree fully; an empty one agrees with no other.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(f), _ANCHOR) for f in (one, other))
    if not len(a) or not len(b):
        return 0.0
    top = min(_complete_to(a), _complete_to(b))
    a, b = a[a["mark"] <= top], b[b["mark"] <= top]
    _, i, j = np.intersect1d(a["mark"], b["mark"], assume_unique=True, return_indices=True)
    jaccard = _in_order(b["place"][j][np.argsort(a["place"][i])].tolist()) / (len(a) + len(b) - len(i))
    return 2 * jaccard / (1 + jaccard)


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of a text column; only ``ROWS`` texts at a time become Python strings."""
    parts = (texts[i : i + ROWS].to_pylist() for i in range(0, len(texts), ROWS))
    return pa.array([mark for part in parts for mark in text_fingerprints(part)], pa.string())


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """How alike the texts behind two fingerprint columns are."""
    return pd.Series([alike(a, b) for a, b in zip(one, other)], dtype=float)
