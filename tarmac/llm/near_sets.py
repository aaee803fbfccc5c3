"""Documents whose sets of word n-grams nearly agree, and the groups they form.

An exact Jaccard join in three steps, none of which lists the pairs of a group:

1. *Signatures.* Two sets that reach the threshold differ in few n-grams. Deal
   every set into more parts than that by n-gram hash, and at least one part
   must be equal in both. Each set sends a hash of its fullest parts; sets with
   a signature in common meet in the candidate group of the smallest of them. No
   qualifying pair is missed, and a document sends signatures in proportion to
   its size.
2. *Prefix tree.* Each candidate group's texts go to one task. Their sets, in
   one global order, form a prefix tree; every set walks it, counting the
   overlap of shared beginnings once and leaving subtrees that cannot reach the
   threshold or hold only documents already in its group.
   Groups larger than ``block`` are split into pairs of blocks.
3. *Components.* Links found in different tasks are joined into components.

Documents with equal sets are handled once and share their component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import in_filter, membership_filter
from tarmac.llm.words import UNSPACED, block_words, gram_hashes, mix, text_blocks
from tarmac.operators.components import linked_components
from tarmac.session import stored

#: Documents of a candidate group that one task compares with as many others.
BLOCK = 1000


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams, ascending; a shorter text is one n-gram."""
    for _, block in text_blocks(texts):
        words, bounds = block_words(block, UNSPACED)
        grams = gram_hashes(words, size)
        for a, b in zip(bounds, bounds[1:]):
            own = grams[a : b - size + 1] if b - a >= size else gram_hashes(words[a:b], b - a)[: b - a]
            own = np.sort(own)
            yield own[np.append(True, own[1:] != own[:-1])[: len(own)]]


@cache
def _size_class(n: int) -> tuple[int, int]:
    """The range of set sizes [low, high) that are compared with a set of n."""
    low, high = 1, 2
    while high <= n:
        low, high = high, high * 2
    return low, high


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of the set, one of which every similar enough set has too.

    All sets of a size class are dealt into the same number of parts, more than
    the n-grams in which any two similar ones differ. A set sends its fullest
    parts, one more than the n-grams in which it can differ from a partner of
    any size: if it left out the fullest part that is equal in both, it would
    leave out all equal parts, which are more than it leaves out. A set that
    could match one of the next class sends signatures for that class too.
    """
    n = len(grams)
    if not n:
        return grams
    low, high = _size_class(n)
    tops = [high] + [_size_class(high)[1]] * (100 * n >= percent * high)
    out = []
    for top in tops:
        parts = ((100 - percent) * 2 * (top - 1) // (100 + percent) + 1) * 5 // 4
        differing = (100 - percent) * (n + min(top - 1, 100 * n // percent)) // (100 + percent)
        spread = mix(grams ^ np.uint64(top))
        part = (spread % np.uint64(parts)).astype(np.int64)
        sizes = np.bincount(part, minlength=parts)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(spread[np.argsort(part)], out=sums[1:])
        stops = np.cumsum(sizes)
        marks = mix(sums[stops] - sums[stops - sizes] + np.arange(top, top + parts, dtype=np.uint64))
        fullness = (sizes.astype(np.uint64) << np.uint64(40)) | (marks >> np.uint64(24))  # ties fall alike in all sets
        out.append(marks[np.argsort(fullness)[parts - differing - 1 :]])
    return np.concatenate(out)


def _describe(size: int, percent: int):
    """Size, digest and signatures of each text's set; a task sends those of equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()
        for batch in batches:
            n, digest, marks = [], [], []
            for grams in shingle_sets(batch.column("text").to_pylist(), size):
                n.append(len(grams))
                digest.append(np.concatenate((grams.sum(keepdims=True), (grams * grams).sum(keepdims=True))).tobytes())
                marks.append(signatures(grams if digest[-1] not in sent else grams[:0], percent).view(np.int64))
                sent.add(digest[-1])
            offsets = np.concatenate(([0], np.cumsum([len(m) for m in marks]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n, pa.int64()),
                    pa.array(digest, pa.binary()),
                    pa.ListArray.from_arrays(offsets, np.concatenate(marks or [np.zeros(0, np.int64)])),
                ],
                ["doc_id", "n_shingles", "digest", "signatures"],
            )

    return run


class PrefixTree:
    """Sets of numbers in one order, with beginnings that several share stored once."""

    def __init__(self, sets: list[np.ndarray]):
        """``sets`` are ascending arrays of ranks, themselves in ascending order."""
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        self.root = self._node(0, len(sets), 0)

    def _node(self, low: int, high: int, depth: int) -> list:
        """[first set, last set + 1, depth above, depth below, smallest size, largest, children or None]."""
        a, b = self.sets[low], self.sets[high - 1]
        n = min(len(a), len(b))
        apart = np.flatnonzero(a[depth:n] != b[depth:n])
        sizes = self.sizes[low:high]
        return [low, high, depth, depth + int(apart[0]) if len(apart) else n, int(sizes.min()), int(sizes.max()), None]

    def _children(self, node: list) -> list:
        if node[6] is None:
            low, high, _, depth, *_ = node
            node[6] = []
            while low < high and len(self.sets[low]) == depth:
                low += 1
            while low < high:
                token, stop = self.sets[low][depth], high
                if self.sets[high - 1][depth] != token:
                    a, stop = low, high - 1  # the first set with a later token lies in (a, stop]
                    while stop - a > 1:
                        middle = (a + stop) // 2
                        a, stop = (middle, stop) if self.sets[middle][depth] == token else (a, middle)
                node[6].append(self._node(low, stop, depth))
                low = stop
        return node[6]

    def join(self, percent: int, ranks: int) -> np.ndarray:
        """A group number for each set; similar sets, and chains of them, share one."""
        group = np.arange(len(self.sets))
        marked = np.zeros(ranks, bool)
        for i, own in enumerate(self.sets):
            marked[own] = True
            walk = [(self.root, 0)]
            while walk:
                node, shared = walk.pop()
                low, high, above, below, smallest, largest, _ = node
                if high <= i + 1 or (group[low:high] == group[i]).all():
                    continue
                if below > above:
                    edge = self.sets[low][above:below]
                    shared += int(np.count_nonzero(marked[edge]))
                    left = len(own) - int(np.searchsorted(own, edge[-1], "right"))
                else:
                    left = len(own)
                best = shared + min(left, largest - below)
                if (100 + percent) * best < percent * (len(own) + smallest):
                    continue
                if smallest == below and (100 + percent) * shared >= percent * (len(own) + below):
                    ends = low + int(np.count_nonzero(self.sizes[low:high] == below))
                    group[np.isin(group, group[low:ends])] = group[i]
                walk += [(child, shared) for child in self._children(node)]
            marked[own] = False
        return group


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The position of the first set of each set's group, joined through a prefix tree."""
    values, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(values), np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(values))  # common n-grams first, to be shared
    ordered = [np.sort(part) for part in np.split(place[ranks], np.cumsum([len(s) for s in sets])[:-1])]
    order = sorted(range(len(sets)), key=lambda i: ordered[i].astype(">i8").tobytes())
    group = PrefixTree([ordered[i] for i in order]).join(percent, len(values))
    first = np.full(len(sets), len(sets))
    np.minimum.at(first, group, order)
    out = np.empty(len(sets), np.int64)
    out[order] = first[group]
    return out


def _join_group(size: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        first = similar_groups(list(shingle_sets(rows["text"], size)), percent)
        return pd.DataFrame({"doc_id": rows["doc_id"], "first": rows["doc_id"].to_numpy()[first]})

    return run


def _passes(filter_bits: np.ndarray, spark: SparkSession):
    """A column function: whether a 64-bit hash may be in a membership filter."""
    bits = spark.sparkContext.broadcast(filter_bits)

    @F.pandas_udf("boolean")
    def passes(keys: pd.Series) -> pd.Series:
        return pd.Series(in_filter(bits.value, keys.to_numpy()))

    return passes


def _comparisons(marks: DataFrame, block: int) -> DataFrame:
    """(set, task) for each set with a signature partner and each task that compares it.

    Takes (set, signature). Sets with a signature in common meet in the task of the smallest of them.
    """
    known = stored(
        marks.groupBy("signature").agg(F.min("set").alias("hub"), F.max("set").alias("last")).where("hub < last"),
        "shared-signatures",
    ).drop("last")
    shared = _passes(membership_filter(known, "signature"), marks.sparkSession)
    members = stored(marks.where(shared("signature")).join(known, "signature").select("set", "hub").distinct(), "candidates")
    # Written out, so that the join below can split a group with very many members.
    blocks = stored(members.groupBy("hub").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")), "group-sizes")
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct("hub", F.least(own, other).alias("a"), F.greatest(own, other).alias("b")),
    )
    return members.join(blocks, "hub").select("set", F.explode(pairs).alias("task"))


def near_sets(documents: DataFrame, size: int, percent: int, block: int = BLOCK) -> DataFrame:
    """Group documents by the Jaccard similarity of their word n-gram sets.

    Takes ``documents`` (doc_id, text), ignoring other columns. Words are runs
    of anything but ASCII white space, A-Z in lower case; a set holds the
    distinct runs of ``size`` words, or the whole text if it has fewer. Two
    documents are linked when 100 * intersection >= percent * union, and
    component_id is the smallest doc_id reachable through links. Returns
    doc_id, n_shingles, component_id, one row per input row. A null, empty or
    blank text has no n-grams and is linked with nothing.
    """
    described = stored(
        documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(
            _describe(size, percent),
            f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_shingles long, digest binary, signatures array<long>",
        ),
        "described",
    )
    sets = described.select("doc_id", "n_shingles", "digest")
    firsts = stored(
        sets.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first")), "distinct-sets"
    )
    key = F.xxhash64("digest").alias("set")
    tasks = _comparisons(described.select(key, F.explode("signatures").alias("signature")), block)
    tasks = stored(tasks.join(firsts.select(key, F.col("first").alias("doc_id")), "set").select("doc_id", "task"), "comparisons")
    compared = _passes(
        membership_filter(tasks.select(F.xxhash64("doc_id").alias("key")), "key"), documents.sparkSession
    )
    texts = documents.select("doc_id", "text").where(compared(F.xxhash64("doc_id")))
    found = stored(
        texts.join(tasks, "doc_id")
        .groupBy("task")
        .applyInPandas(_join_group(size, percent), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, first long"),
        "links",
    )
    components = linked_components(found, "doc_id", "first").select(F.col("node").alias("first"), "component")
    groups = firsts.join(components, "first", "left").select("digest", "n_shingles", F.coalesce("component", "first").alias("component"))
    return sets.join(groups, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def run_near_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose sets of four-word n-grams agree by 85 percent or more."""
    return near_sets(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=4, percent=85)
