"""Byte-pair encoding of words, sharing the work on common beginnings.

In a byte-pair encoding the pieces of a word's beginning, up to any boundary
between pieces, are the encoding of that beginning. So it is enough to know the
last piece of every beginning: the only piece that ends there and that merging
would leave beside the piece before it. The distinct words of a batch are
visited in sorted order, which is a depth-first walk of their prefix tree; a
stack holds the last piece of each beginning, and words that begin alike share
that part of it.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distinct words whose pieces a Python worker remembers, over all its tasks of a job, before it starts afresh.
REMEMBERED = 600_000


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary files.

    Printable Latin-1 characters stand for themselves, the others for
    characters from U+0100 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordPieces:
    """Encoder and decoder of a vocabulary whose words end in a marked piece."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.longest = max(map(len, self.ids))
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.names = {i: name for name, i in (self.ids | self.special).items()}
        self.letters = byte_letters()
        self.words = regex.compile(definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace("\\s", "\\p{White_Space}"))
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self._forget()
        self.edges: dict[tuple[str, int], list[tuple[str, float]] | None] = {}
        self.fitting: dict[tuple[str, str], bool] = {}

    def _forget(self) -> None:
        self.known = {name: struct.pack("<I", i) for name, i in self.special.items()}

    def merge(self, pieces: list[str], least: int = 1) -> list[str]:
        """Merge neighbours, best rank first and leftmost among equals, until none can be or ``least`` are left."""
        while len(pieces) > least:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(pieces, pieces[1:])))
            if rank == len(self.ranks):
                break
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
        return pieces

    def edge(self, piece: str, side: int) -> list[tuple[str, float]] | None:
        """The parts that stand at one edge of a piece while it is merged, from the whole down to a letter.

        Each comes with the rank of the merge that takes it in. None for a
        piece that merging its letters doesn't give.
        """
        if (piece, side) not in self.edges:
            self.edges[piece, side] = self._edge(piece, side)
        return self.edges[piece, side]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]] | None:
        parts, rank = [], float("inf")
        while True:
            parts.append((piece, rank))
            body = piece.removesuffix(self.end) or piece
            letters = list(body)
            letters[-1] += piece[len(body) :]
            if len(letters) == 1:
                return parts
            halves = tuple(self.merge(letters, least=2))
            if halves not in self.ranks:
                return None
            piece, rank = halves[side], self.ranks[halves]

    def fits(self, before: str, piece: str) -> bool:
        """Whether merging leaves the two pieces as they are, side by side.

        It doesn't if some merge across their border comes before the merges
        that take its two parts in. Of equal merges the left one comes first.
        """
        pair = before, piece
        fitting = self.fitting.get(pair)
        if fitting is None:
            fitting = self.fitting[pair] = self._fits(before, piece)
        return fitting

    def _fits(self, before: str, piece: str) -> bool:
        own = self.edge(piece, 0)
        if own is None or not before:
            return own is not None
        last = len(self.ranks)
        for a, taken_a in self.edge(before, 1):
            for b, taken_b in own:
                rank = self.ranks.get((a, b), last)
                if rank < last and rank < taken_a and rank <= taken_b:
                    return False
        return True

    def _last(self, word: str, stop: int, lasts: list[str], end: str) -> str:
        """The last piece of ``word[:stop]``, given those of all shorter beginnings."""
        for start in range(max(0, stop - self.longest), stop):
            piece = word[start:stop] + end
            if piece in self.ids and self.fits(lasts[start], piece):
                return piece
        raise ValueError(f"no piece ends {word[:stop]!r}")

    def learn(self, words: set[str]) -> None:
        """Work out the ids of new words, kept as little-endian 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self._forget()
        spelled = sorted(("".join([self.letters[b] for b in w.encode()]), w) for w in words if w not in self.known)
        lasts, previous = [""], ""
        for word, plain in spelled:
            same, most = 0, min(len(lasts) - 1, len(word) - 1)
            while same < most and word[same] == previous[same]:
                same += 1
            del lasts[same + 1 :]
            for stop in range(same + 1, len(word)):
                lasts.append(self._last(word, stop, lasts, ""))
            pieces, left = [self._last(word, len(word), lasts, self.end)], len(word)
            left -= len(pieces[0]) - len(self.end)
            while left:
                pieces.append(lasts[left])
                left -= len(lasts[left])
            self.known[plain] = struct.pack(f"<{len(pieces)}I", *[self.ids[p] for p in reversed(pieces)])
            previous = word

    def split(self, text: str) -> list[str]:
        """The words of a text, normalised; special tokens stay whole."""
        parts = self.cut.split(text) if self.cut else [text]
        out = []
        for i, part in enumerate(parts):
            # Each character is lower-cased by itself, so a capital sigma never takes its final form.
            out += [part] if i % 2 else self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        split = [self.split(text) for text in texts]
        self.learn({w for words in split for w in words})
        return [b"".join([self.known[w] for w in words]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text's pieces with spaces between them, which is all this vocabulary keeps."""
        return " ".join([self.names[i] for i in memoryview(ids).cast("I")])


def encode_words(documents: DataFrame, vocabulary: str, block: int = 500) -> DataFrame:
    """Encode every text into word pieces and decode the ids again.

    Takes ``documents`` (doc_id, text), ignoring other columns, and the path of
    a ``tokenizers`` file for byte-level BPE with word ends. Returns doc_id, ids
    (little-endian unsigned 32-bit numbers) and decoded (the pieces with spaces
    between them). A null text counts as empty and has no ids.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(WordPieces(json.load(file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker's tasks share the broadcast encoder and the words it learns. Spark drops both when the worker turns to other work.
        pieces = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, block):
                part = batch.slice(first, block)
                ids = pieces.encode([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array([pieces.decode(i) for i in ids], pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")


def run_encode_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its number of word pieces, and digests of their ids and of the decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_words(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
