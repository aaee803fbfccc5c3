"""Passages that documents share with a benchmark, found by winnowing.

Of every window of consecutive word n-grams, the n-gram with the smallest hash
is kept (Schleimer et al., 2003). Two texts that share ``window`` words keep
the same n-gram of them, so a join on kept n-grams finds every shared passage;
each match then extends over the words around it. An item shorter than
``window`` is one window of its own length.

Documents send only kept n-grams that pass a filter of bounded size made from
the benchmark's, each with the words around it; no texts are shuffled. The
join is an ordinary one: Spark broadcasts the benchmark's side if it is small
and splits skewed keys if it is not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import in_filter, membership_filter
from tarmac.llm.words import LETTERS, block_words, gram_hashes, mix, sequence_hash, text_blocks, word_hashes
from tarmac.session import stored

#: Words that must agree in a row.
WINDOW = 10
#: Words of the n-grams that winnowing keeps or drops.
GRAM = 5

_ANCHOR = "anchor long, position int, gram int, need int, around array<long>"


def kept_grams(words: np.ndarray, stops: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the n-grams that winnowing keeps.

    ``stops`` tells for each word where its text ends in ``words``. Of equal
    hashes in a window the last is kept, so equal windows keep the same one.
    """
    grams = gram_hashes(words, gram)
    width = window - gram + 1
    if len(grams) < width:
        return grams[:0], np.zeros(0, np.int64)
    starts = np.flatnonzero(np.arange(window, len(words) + 1) <= stops[: len(grams) - width + 1])
    best, at = grams[starts], starts.copy()
    for i in range(1, width):
        later = grams[starts + i]
        at = np.where(later <= best, starts + i, at)
        best = np.minimum(best, later)
    kept = np.zeros(len(words), bool)
    kept[at] = True
    at = np.flatnonzero(kept)
    return grams[at], at


def _anchors(words, bounds, lengths, window, gram, edge, keep) -> list[tuple]:
    """(text, hash, position, n-gram size, words needed, words around) arrays per n-gram size.

    ``lengths`` are those of the benchmark's short items, for which every
    n-gram of that length counts. ``keep`` picks hashes; ``edge`` stands for the
    words beyond a text's ends.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    stops, out = bounds[1:][text], []
    for size, need in [(gram, window), *((n, n) for n in lengths)]:
        if need == window:
            keys, at = kept_grams(words, stops, window, gram)
        else:
            at = np.flatnonzero(np.arange(len(words)) + size <= stops)
            keys = gram_hashes(words, size)[at]
        keys = mix(keys + np.uint64(need))
        chosen = keep(keys)
        keys, at = keys[chosen], at[chosen]
        if len(at):
            near = at[:, None] + np.arange(size - need, need)
            inside = (near >= bounds[text[at]][:, None]) & (near < stops[at][:, None])
            around = np.where(inside, words[np.clip(near, 0, len(words) - 1)], np.uint64(edge))
            out.append((text[at], keys, at - bounds[text[at]], size, need, around))
    return out


def _columns(found: list[tuple]) -> tuple[np.ndarray, list[pa.Array]]:
    """The text number of each anchor, and the anchors as columns."""
    sizes = [len(f[0]) for f in found]
    joined = lambda i, kind: np.concatenate([f[i] for f in found] or [np.zeros(0)]).astype(kind)
    each = lambda values, kind: np.repeat(np.array(values, kind), sizes)
    widths = each([f[5].shape[1] for f in found], np.int32)
    flat = np.concatenate([f[5].ravel() for f in found] or [np.zeros(0, np.uint64)])
    return joined(0, np.int64), [
        pa.array(joined(1, np.uint64).view(np.int64)),
        pa.array(joined(2, np.int32)),
        pa.array(each([f[3] for f in found], np.int32)),
        pa.array(each([f[4] for f in found], np.int32)),
        pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(widths))).astype(np.int32), flat.view(np.int64)),
    ]


_ANCHOR_NAMES = ["anchor", "position", "gram", "need", "around"]


def _item_anchors(window: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                words = word_hashes(text, LETTERS)
                short = [len(words)] if 0 < len(words) < window else []
                for _, *rest in _anchors(words, np.array([0, len(words)]), short, window, gram, 1, lambda k: slice(None)):
                    found.append((np.full(len(rest[0]), row), *rest))
            rows, columns = _columns(found)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(rows)), *columns], ["item_id", *_ANCHOR_NAMES])

    return run


def _document_anchors(known, lengths: list[int], window: int, gram: int):
    """One row per document with position -1, and one per n-gram that the benchmark may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_match = partial(in_filter, known.value)
        for batch in batches:
            for first, block in text_blocks(batch.column("text").to_pylist()):
                words, bounds = block_words(block, LETTERS)
                texts = np.concatenate([sequence_hash(words[a:b]) for a, b in zip(bounds, bounds[1:])])
                every = np.arange(len(block))
                found = [(every, texts, np.full(len(block), -1), 0, 1, np.zeros((len(block), 0), np.uint64))]
                found += _anchors(words, bounds, lengths, window, gram, 0, may_match)
                rows, columns = _columns(found)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(rows + first)),
                        pa.array(texts[rows].view(np.int64)),
                        pa.array(np.diff(bounds)[rows]),
                        *columns,
                    ],
                    ["doc_id", "words_key", "n_words", *_ANCHOR_NAMES],
                )

    return run


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Words of each document that lie in a passage shared with a benchmark item.

    Takes ``documents`` (doc_id, text) and ``benchmark`` (item_id, text);
    other columns are ignored. Words are runs of letters, digits and
    non-ASCII characters, A-Z in lower case. Returns doc_id, n_words, hits
    (the positions of shared words, ascending) and items (the ids found, as
    sorted strings). A null or empty text has no words and shares nothing. Rows
    equal in doc_id and words count as one document. Words are compared by 64-bit
    hashes.
    """
    items = stored(
        benchmark.select("item_id", "text").mapInArrow(
            _item_anchors(window, gram), f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, {_ANCHOR}"
        ),
        "benchmark-anchors",
    )
    lengths = [r["need"] for r in items.where(F.col("need") < window).select("need").distinct().collect()]
    known = documents.sparkSession.sparkContext.broadcast(membership_filter(items, "anchor"))
    found = documents.select("doc_id", "text").mapInArrow(
        _document_anchors(known, sorted(lengths), window, gram),
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, words_key long, n_words long, {_ANCHOR}",
    )
    items = items.select("anchor", "need", "item_id", F.col("around").alias("item_words"))
    return (
        found.join(items, ["anchor", "need"], "left")
        .select("*", _extent().alias("hit"))
        .groupBy("doc_id", "words_key", "n_words")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit")))).alias("hits"),
            F.array_sort(F.collect_set(F.when(F.size("hit") > 0, F.col("item_id").cast("string")))).alias("items"),
        )
        .drop("words_key")
    )


def _extent():
    """Positions of the document's words that agree with the item's around an anchor.

    None if fewer agree in a row than are needed.
    """
    side = F.col("need") - F.col("gram")
    same = F.zip_with("around", "item_words", lambda a, b: a == b)

    def run(part):
        end = F.array_position(part, False)
        return F.when(end == 0, side).otherwise(end - 1).cast("int")

    left = run(F.reverse(F.slice(same, 1, side)))
    right = run(F.slice(same, side + F.col("gram") + 1, side))
    whole = F.forall(F.slice(same, side + 1, F.col("gram")), lambda x: x)
    enough = whole & (left + F.col("gram") + right >= F.col("need"))
    first = F.col("position") - left
    return F.when(enough, F.sequence(first, F.col("position") + F.col("gram") + right - 1))


def run_benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, those shared with benchmark items, and a digest of the items."""
    found = benchmark_overlap(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
