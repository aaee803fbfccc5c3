"""Exact copies of texts, found with a Bloom filter of the hashes that may occur twice.

A first pass puts every text's hash into a filter that counts to two. A second
pass looks all hashes up: those that the filter shows only once are certainly
alone and go straight through, and only the others are grouped. The filter's
size is bounded; where it fills up, more rows are grouped, and the result is
the same. Texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import stored

#: Places in the filter for each text; a text takes two of them.
ROOM = 16
#: A filter has 2**16 to 2**28 places, a bit each: 32 MB at most.
SMALLEST, LARGEST = 16, 28
#: log2 of the places in one part of the filter.
PART = 16
#: A group with more than this share of all rows is broadcast to them, so there are at most as many as its inverse.
HOT = 1e-4


def _digests(documents: DataFrame) -> DataFrame:
    """Each row with a number of its own, the digest of its normalised text and 64 bits of that."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sha256((raw or b"").lower()).digest() for raw in batch.column("raw").to_pylist()]  # lowers A-Z only
            keys = np.frombuffer(b"".join(found), np.int64)[::4]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found), pa.array(keys)], ["doc_id", "digest", "key"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    raw = documents.select("doc_id", F.col("text").cast("binary").alias("raw"))
    digests = raw.mapInArrow(run, f"doc_id {kind}, digest binary, key long")
    return stored(digests.withColumn("row", F.monotonically_increasing_id()), "text-digests")


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    """The two places of each hash in a filter of 2**bits places."""
    keys = keys.view(np.uint64)
    return np.concatenate((keys >> np.uint64(64 - bits), keys & np.uint64((1 << bits) - 1)))


def repeated_filter(digests: DataFrame, bits: int) -> np.ndarray:
    """One bit a place, set where two or more of the hashes in ``key`` fall.

    Tasks send the places they fill part by part, as 16-bit numbers, so a text
    costs about four bytes of shuffle. Each part is then counted as it streams in.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.sort(_places(batch.column("key").to_numpy(), bits))
            parts, first = np.unique(places >> np.uint64(PART), return_index=True)
            inside = np.split(places.astype(np.uint16), first[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts.astype(np.int32)), pa.array([i.tobytes() for i in inside[: len(parts)]], pa.binary())], ["part", "places"]
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, places in zip(batch.column("part").to_pylist(), batch.column("places").to_pylist()):
                new = np.bincount(np.frombuffer(places, np.uint16), minlength=1 << PART)
                seen[part] = np.minimum(new + seen.get(part, 0), 2).astype(np.uint8)
        twice = [np.packbits(counts == 2).tobytes() for counts in seen.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int32()), pa.array(twice, pa.binary())], ["part", "places"])

    schema = "part int, places binary"
    filled = digests.select("key").mapInArrow(fill, schema).repartition("part").mapInArrow(count, schema).toArrow()
    out = np.zeros((1 << (bits - PART), 1 << (PART - 3)), np.uint8)
    for part, places in zip(filled["part"].to_pylist(), filled["places"].to_pylist()):
        out[part] = np.frombuffer(places, np.uint8)
    return out.ravel()


def exact_copies(documents: DataFrame) -> DataFrame:
    """Group rows whose texts are equal but for the case of A-Z, and tell which one stays.

    Takes ``documents`` (doc_id, text), ignoring other columns; a null text
    counts as empty. Returns for every row doc_id, keep_id (the largest doc_id
    of its group, whose row stays), group_size, kept and text_sha256 (of the
    UTF-8 text with A-Z in lower case). If several rows of a group share its
    largest doc_id, one of them stays; a null doc_id is below all others.
    """
    digests = _digests(documents)
    total = digests.count()
    bits = min(max(int(ROOM * total).bit_length(), SMALLEST), LARGEST)
    shared = documents.sparkSession.sparkContext.broadcast(repeated_filter(digests, bits))

    @F.pandas_udf("boolean")
    def maybe_repeated(keys: pd.Series) -> pd.Series:
        places = _places(keys.to_numpy(), bits)
        found = shared.value[places >> np.uint64(3)] >> (7 - (places & np.uint64(7))).astype(np.uint8) & 1
        return pd.Series(found[: len(keys)] & found[len(keys) :] == 1)

    marked = stored(digests.withColumn("maybe", maybe_repeated("key")).drop("key"), "marked-digests")
    alone = marked.where(~F.col("maybe")).withColumn("last", F.struct("doc_id", "row")).withColumn("n", F.lit(1).cast("long"))
    maybe = marked.where("maybe")
    groups = maybe.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("n"))
    groups = stored(groups, "copy-groups")
    hot = groups.where(F.col("n") > HOT * total)
    in_hot = maybe.join(F.broadcast(hot), "digest")
    others = maybe.join(F.broadcast(hot.select("digest")), "digest", "left_anti").join(groups.where(F.col("n") <= HOT * total), "digest")
    return alone.unionByName(in_hot).unionByName(others).select(
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("last.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def run_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact copies among all documents."""
    return exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
