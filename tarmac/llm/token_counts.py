"""Token counts of documents, without making their token ids.

A byte-level BPE first cuts a text into words with their leading space; pieces
never cross those cuts. So the pieces of each distinct word are counted once,
and a document's count is the sum over its word frequencies.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Where byte-level BPE cuts a text: contractions, letters, digits, signs, white space.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Distinct words whose counts a Python worker remembers, over all its tasks, before it starts afresh.
REMEMBERED = 600_000


class PieceCounts:
    """Number of pieces of each distinct word seen so far."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.counts: dict[str, int] = {}

    def frequencies(self, text: str) -> tuple[int, Counter]:
        """The special tokens in a text, and how often each other word occurs."""
        parts = self.special.split(text) if self.special else [text]
        words: Counter = Counter()
        for part in parts:
            words.update(WORD.findall(part))
        return len(parts) - 1, words

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        found = [self.frequencies(text) for text in texts]
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        new = list({w for _, words in found for w in words if w not in self.counts})
        encoded = self.tokenizer.encode_batch(new, add_special_tokens=False)
        self.counts.update(zip(new, map(len, encoded)))
        return [special + sum(self.counts[w] * n for w, n in words.items()) for special, words in found]


@cache
def shared_counts(definition: str) -> PieceCounts:
    """The counter that all tasks of a Python worker use, with the words it has seen."""
    return PieceCounts(definition)


def count_tokens(documents: DataFrame, vocabulary: str, block: int = 500) -> DataFrame:
    """Count the tokens of every text.

    Takes ``documents`` (doc_id, text), ignoring other columns, and the path of
    a ``tokenizers`` file for byte-level BPE without truncation. Returns doc_id,
    n_bytes (UTF-8) and n_tokens. A special token's name inside a text counts
    as that token. A null text counts as empty and has none.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        pieces = shared_counts(definition.value)
        for batch in batches:
            for first in range(0, batch.num_rows, block):
                part = batch.slice(first, block)
                texts = [text or "" for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(text.encode()) for text in texts], pa.int64()),
                        pa.array(pieces.count(texts), pa.int64()),
                    ],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")


def run_count_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of 512 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)
