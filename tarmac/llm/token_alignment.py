"""How the tokens of two tokenizers line up on the same texts.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end at the
same byte, the text falls into groups; inside a group, every pair of tokens
that share bytes is a link. Links are counted over the whole corpus, so each
document also tells how usual its own links are.

Tokens are handled as Arrow lists: flattened with their parents, placed by
running sums of their lengths, and joined on the places where they end.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.words import text_blocks
from tarmac.session import new_state_dir

#: Parts of a text that begins with a space. A new one begins at each single space between two
#: characters that aren't white space, as no token of either kind crosses that place.
PART = re.compile(r"\s+\S+(?:(?:\s\s+|[^\S ])\S+)*(?:\s+\Z)?|\s+")
#: Memory for the parts whose tokens a Python worker remembers before it starts afresh, in bytes, about.
REMEMBERED = 1 << 25
#: Bytes of text that are aligned at once; a longer text is a block of its own.
BLOCK = 1 << 20
#: Documents whose links are counted at once.
ROWS = 1000
#: Pairs of tokens whose counts every task holds, 17 bytes each; the rarer ones are joined by Spark.
COMMON = 1 << 19
#: Distinct pairs that a task counts before it hands them on.
HELD = 1 << 21


class Vocabularies:
    """A byte-level BPE (A) and a sentencepiece model (B), with the bytes of each of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
        bytes_a = [b""] * self.a.get_vocab_size()
        for piece, number in self.a.get_vocab().items():
            bytes_a[number] = bytes(byte_of.get(char, 0) for char in piece)
        bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.b.id_to_piece(list(range(self.b.get_piece_size()))))
        ]
        self.bytes_a, self.bytes_b = pa.array(bytes_a), pa.array(bytes_b)
        self.length_a, self.length_b = (pc.binary_length(b).to_numpy() for b in (self.bytes_a, self.bytes_b))

        self.forget()

    def forget(self) -> None:
        """Start without remembered parts."""
        none = pa.array([], pa.list_(pa.int32()))
        self.known: dict[str, int] = {}
        self.tokens, self.intact, self.held = (none, none), np.zeros(0, bool), 0

    def encode(self, parts: list[str]) -> tuple[np.ndarray, tuple[pa.ListArray, pa.ListArray], np.ndarray]:
        """The number of each part, which begins with a space, and for all numbers the tokens of both kinds.

        Also says which parts both tokenizers give back unchanged.
        """
        if self.held > REMEMBERED:
            self.forget()
        new = list({part for part in parts if part not in self.known})
        if new:
            self.held += sum(map(len, new)) + 100 * len(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            texts, ids = pa.array(new, pa.string()), pa.list_(pa.int32())
            a = pa.array([e.ids for e in self.a.encode_batch_fast(new, add_special_tokens=False)], ids)
            b = pa.array(self.b.encode([part[1:] for part in new], num_threads=1), ids)  # it adds the space itself
            intact = _gives_back(texts, a, self.bytes_a) & _gives_back(texts, b, self.bytes_b)
            self.tokens = tuple(pa.concat_arrays(both) for both in zip(self.tokens, (a, b)))
            self.intact = np.concatenate((self.intact, intact))
        return np.array([self.known[part] for part in parts], np.int64), self.tokens, self.intact


def _bytes(strings: pa.Array) -> np.ndarray:
    """The bytes of all strings of an array in one run."""
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(strings)], pa.int32()), strings.cast(pa.binary())), b"")
    return np.frombuffer(whole[0].as_buffer(), np.uint8)


def _gives_back(parts: pa.StringArray, tokens: pa.ListArray, token_bytes: pa.BinaryArray) -> np.ndarray:
    """For each part, whether its tokens' bytes are its own."""
    lengths = pc.binary_length(parts).to_numpy()
    made = token_bytes.take(pc.list_flatten(tokens))
    parents = pc.list_parent_indices(tokens).to_numpy()
    same = np.bincount(parents, pc.binary_length(made).to_numpy(), len(parts)) == lengths
    off = _bytes(made.filter(pa.array(same[parents]))) != _bytes(parts.filter(pa.array(same)))
    same[np.repeat(np.flatnonzero(same), lengths[same])[off]] = False
    return same


@cache
def shared_vocabularies(byte_level: str, pieces: bytes) -> Vocabularies:
    """The vocabularies that all tasks of a Python worker use."""
    return Vocabularies(byte_level, pieces)


class Alignment(NamedTuple):
    """The aligned tokens of some texts."""

    #: Tokens of A and of B and groups of each text, one row a text.
    counts: np.ndarray
    #: Each text's groups as ``a1,a2|b1;a3|b2,b3``.
    groups: list[str]
    #: The pairs of tokens that each text links (text, a, b), and how often (times), by text.
    links: pa.Table


def _joined(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Numbers as text, joined by commas up to each end."""
    offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(numbers).cast(pa.string())), ",")


def align(texts: list[str], vocabularies: Vocabularies) -> Alignment:
    """Encode texts with both tokenizers and link their tokens.

    A text that is empty, or that one of them doesn't give back byte by byte, has no tokens.
    """
    cut = [PART.findall(" " + text) if text else [] for text in texts]
    text = np.repeat(np.arange(len(texts)), [len(parts) for parts in cut])
    part, (a, b), intact = vocabularies.encode([part for own in cut for part in own])
    whole = np.ones(len(texts), bool)
    whole[text[~intact[part]]] = False
    part, text = part[whole[text]], text[whole[text]]

    def placed(lists: pa.ListArray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every token, its text, and where it ends; places run on through all texts, so one names text and end."""
        taken = lists.take(pa.array(part))
        tokens = pc.list_flatten(taken).to_numpy()
        return tokens, text[pc.list_parent_indices(taken).to_numpy()], np.cumsum(lengths[tokens])

    a, text_a, end_a = placed(a, vocabularies.length_a)
    b, text_b, end_b = placed(b, vocabularies.length_b)
    ends = pa.table({"end": end_a, "a": np.arange(len(a))}).join(
        pa.table({"end": end_b, "b": np.arange(len(b))}), "end", join_type="inner", use_threads=False
    )
    last_a, last_b = np.sort(ends["a"].to_numpy()), np.sort(ends["b"].to_numpy())
    groups = pc.binary_join_element_wise(_joined(a, last_a + 1), _joined(b, last_b + 1), "|")
    n = np.stack([np.bincount(t, minlength=len(texts)) for t in (text_a, text_b, text_a[last_a])], axis=1).astype(np.int64)
    bounds = pa.array(np.concatenate(([0], np.cumsum(n[:, 2]))), pa.int32())
    # A's tokens link to the token of B at their end, and B's tokens that end inside a token of A to that one.
    inside = np.ones(len(b), bool)
    inside[last_b] = False
    inside = np.flatnonzero(inside)
    link_a = np.concatenate((np.arange(len(a)), np.searchsorted(end_a, end_b[inside])))
    link_b = np.concatenate((np.searchsorted(end_b, end_a), inside))
    links = pa.table({"text": text_a[link_a], "a": a[link_a], "b": b[link_b]})
    links = links.group_by(["text", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
    return Alignment(n, pc.binary_join(pa.ListArray.from_arrays(bounds, groups), ";").to_pylist(), links.rename_columns({"count_all": "times"}))


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The row of each pair of tokens in a batch, and the pair as one number."""
    a, b = batch.column("link_a"), batch.column("link_b")
    number = pc.list_flatten(a).to_numpy().astype(np.int64) << 32 | pc.list_flatten(b).to_numpy()
    return pc.list_parent_indices(a).to_numpy(), number


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, ROWS) for batch in batches for first in range(0, batch.num_rows, ROWS))


def _aligned(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Counts, digest and links of every document, written to the shared folder for the steps that follow."""
    with open(byte_level, encoding="utf-8") as one, open(pieces, "rb") as other:
        files = documents.sparkSession.sparkContext.broadcast((one.read(), other.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        vocabularies = shared_vocabularies(*files.value)
        for batch in batches:
            for first, block in text_blocks(batch.column("text").to_pylist(), BLOCK):
                found = align([raw.decode() for raw in block], vocabularies)
                links = found.links.combine_chunks()
                offsets = pa.array(np.searchsorted(links["text"].to_numpy(), np.arange(len(block) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(links[c].to_numpy(), pa.int32())) for c in ("a", "b", "times")]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(block)),
                        *[pa.array(column) for column in found.counts.T],
                        pa.array([sha256(g.encode()).hexdigest() if g else "" for g in found.groups]),
                        *lists,
                    ],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "link_a", "link_b", "times"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    aligned = documents.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, "
        "link_a array<int>, link_b array<int>, times array<int>",
    )
    path = new_state_dir(documents.sparkSession, "token-links")
    aligned.write.option("compression", "zstd").parquet(path)
    return documents.sparkSession.read.schema(aligned.schema).parquet(path)


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): how many documents hold each pair linked, and whether none of its A token's pairs has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _slices(batches):
            part = pa.table({"pair": _pairs(batch)[1]}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            part = part.rename_columns(["pair", "n"])
            if held:
                part = pa.concat_tables([held, part]).group_by("pair", use_threads=False).aggregate([("n", "sum")])
                part = part.rename_columns(["pair", "n"])
            held = part
            if len(held) > HELD:
                yield from held.to_batches()
                held = None
        if held:
            yield from held.to_batches()

    counts = aligned.select("link_a", "link_b").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    own = Window.partitionBy(F.shiftright("pair", 32))  # at most one row for each token of B
    counted = counts.withColumn("best", F.col("n") == F.max("n").over(own))
    path = new_state_dir(aligned.sparkSession, "token-pairs")
    counted.write.parquet(path)
    return aligned.sparkSession.read.schema(counted.schema).parquet(path)


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of every document under two tokenizers.

    Takes ``documents`` (doc_id, text), ignoring other columns, the path of a
    ``tokenizers`` file for byte-level BPE that cuts before spaces (A), and that
    of a ``sentencepiece`` BPE model whose pieces hold spaces at their beginning
    only (B). The names of special tokens inside a text are plain text.

    Returns for every row doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links whose pair of tokens occurs in as many documents as any pair
    of the same A token), count_sum (over all links, how many documents hold
    that pair) and groups_sha256 (the digest of the groups, as ``align`` writes
    them). A text that is null or empty, or that a tokenizer doesn't give back
    byte by byte, has no tokens: its numbers are 0 and its digest is empty.
    """
    aligned = _aligned(documents, byte_level, pieces)
    counts = _pair_counts(aligned)
    common = counts.orderBy(F.desc("n"), "pair").limit(COMMON).toArrow().sort_by("pair")
    table = tuple(common[name].to_numpy() for name in ("pair", "n", "best"))
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in _slices(batches):
            row, pair = _pairs(batch)
            times = pc.list_flatten(batch.column("times")).to_numpy()
            at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            known = pairs[at] == pair if len(pair) else np.zeros(0, bool)
            total = lambda rows, of: pa.array(np.bincount(rows, of, batch.num_rows).astype(np.int64))
            best_links = total(row[known], best[at[known]] * times[known])
            link_counts = total(row[known], n[at[known]] * times[known])
            rare = np.cumsum(np.bincount(row[~known], minlength=batch.num_rows))
            rest = pa.StructArray.from_arrays([pa.array(pair[~known]), pa.array(times[~known])], ["pair", "times"])
            rest = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], rare)), pa.int32()), rest)
            columns = [batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")]
            yield pa.RecordBatch.from_arrays(
                [*columns, total(row, times), best_links, link_counts, rest],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "known_best", "known_sum", "rare"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = aligned.mapInArrow(
        run,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, "
        "n_links long, known_best long, known_sum long, rare array<struct<pair: long, times: int>>",
    )
    row = ["row", *[name for name in scored.columns if name != "rare"]]
    # Rows without rare links join by their own number, which spreads them over all tasks; no pair is negative.
    rare = scored.withColumn("row", F.monotonically_increasing_id()).select(*row, F.explode_outer("rare").alias("rare"))
    found = rare.join(counts, F.coalesce("rare.pair", -1 - F.col("row")) == F.col("pair"), "left")
    times = lambda count: F.coalesce(F.sum(F.col("rare.times") * count), F.lit(0))
    return found.groupBy(row).agg(times(F.col("best").cast("int")).alias("best"), times(F.col("n")).alias("sum")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("known_best") + F.col("best")).alias("n_best"),
        (F.col("known_sum") + F.col("sum")).alias("count_sum"),
        "groups_sha256",
    )


def run_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align a byte-level BPE with a sentencepiece model on all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
