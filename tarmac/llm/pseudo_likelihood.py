"""How expected each word of a text is, given the words on both sides of it.

A small network sees two words on either side of a masked word and predicts
that word. The summed log-probabilities of all words of a text are its
pseudo-log-likelihood. The most frequent words have numbers of their own;
rarer words fall into hashed classes, and a rare word's probability is that of
its class times its share of the class's occurrences. The shares come from a
table of all the corpus's words. A word's number has two digits, the second
predicted given the first, so no step is as wide as the vocabulary.

The network learns from every document: each task trains a copy on its own
part of the corpus, and Spark averages the copies by the words they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import UNSPACED, block_words, text_blocks
from tarmac.session import stored

DIGIT = 64
#: Words with a number of their own; the remaining numbers are classes of rarer words.
FREQUENT = 3072
EDGE = DIGIT * DIGIT
#: Words whose counts every task holds, 16 bytes each; Spark joins those of the others.
COUNTED = 200_000
#: Occurrences that each class keeps for words that the corpus lacks.
UNSEEN = 0.5
AROUND = (-2, -1, 1, 2)
WIDTH = 12
HIDDEN = 32
ONES = np.ones(DIGIT, np.float32)

SHAPES = {
    "word": (EDGE + 1, WIDTH), "context": (len(AROUND) * WIDTH, HIDDEN), "context_bias": (HIDDEN,),
    "first": (HIDDEN, DIGIT), "first_bias": (DIGIT,), "between": (HIDDEN, HIDDEN), "given": (DIGIT, HIDDEN),
    "second": (HIDDEN, DIGIT), "second_bias": (DIGIT,),
}


def _word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): the hash of every word of all documents, and how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [block_words(block, UNSPACED)[0] for _, block in text_blocks(batch.column("text").to_pylist())]
            words, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    counted = documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return stored(counted, "word-counts")


def _common_and_classes(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent words' hashes, most frequent first, their counts, and how often the rare words of each class occur."""
    rows = counts.orderBy(F.desc("n"), "word").limit(COUNTED).toArrow()
    common, n = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    totals = np.zeros(EDGE - FREQUENT, np.int64)
    # The number of classes is a power of two, so signed and unsigned hashes have the same remainder.
    for r in counts.groupBy(F.pmod("word", F.lit(len(totals))).alias("class")).agg(F.sum("n").alias("n")).collect():
        totals[r["class"]] = r["n"]
    np.subtract.at(totals, (common[:FREQUENT] % np.uint64(len(totals))).astype(np.int64), n[:FREQUENT])
    return common, n, totals


class WindowNetwork:
    """Predicts a word's two digits from the words around it."""

    def __init__(self, frequent: np.ndarray):
        rng = np.random.default_rng(5)
        self.order = np.argsort(frequent)
        self.frequent = frequent[self.order]
        self.weights = {
            name: (rng.normal(0, 1, shape) / shape[0] ** 0.5 if len(shape) == 2 else np.zeros(shape)).astype(np.float32)
            for name, shape in SHAPES.items()
        }
        self.weights["word"] = rng.normal(0, 0.3, SHAPES["word"]).astype(np.float32)
        self.moved = {name: np.full(shape, 1e-4, np.float32) for name, shape in SHAPES.items()}

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The vocabulary number of each word."""
        rare = FREQUENT + (words % np.uint64(EDGE - FREQUENT)).astype(np.int64)
        if not len(self.frequent):
            return rare
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, self.order[at], rare)

    def windows(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number and those around it; beyond a text's ends stands EDGE."""
        numbers = self.numbers(words)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        near = np.arange(len(words))[:, None] + np.array(AROUND)
        inside = (near >= bounds[text][:, None]) & (near < bounds[text + 1][:, None])
        return numbers, np.where(inside, numbers[np.clip(near, 0, max(len(words) - 1, 0))], EDGE)

    def predict(self, numbers: np.ndarray, around: np.ndarray) -> tuple:
        """Log-probability of each word, and what training needs of the way there."""
        w = self.weights
        seen = w["word"].take(around.ravel(), axis=0).reshape(len(around), -1)
        hidden = np.tanh(seen @ w["context"] + w["context_bias"])
        a, b = numbers // DIGIT, numbers % DIGIT
        inner = np.tanh(hidden @ w["between"] + w["given"].take(a, axis=0))
        log_a, first = _log_share(hidden @ w["first"] + w["first_bias"], a)
        log_b, second = _log_share(inner @ w["second"] + w["second_bias"], b)
        return log_a + log_b, seen, hidden, inner, first, second, a, b

    def learn(self, numbers: np.ndarray, around: np.ndarray, rate: float) -> None:
        """One step up the gradient of the log-probability; weights that moved much move less."""
        w, n, rows = self.weights, len(numbers), np.arange(len(numbers))
        _, seen, hidden, inner, first, second, a, b = self.predict(numbers, around)
        off_first, off_second = (x * (-1 / (x @ ONES))[:, None] for x in (first, second))
        off_first[rows, a] += 1
        off_second[rows, b] += 1
        back_inner = off_second @ w["second"].T * (1 - inner**2)
        back = (off_first @ w["first"].T + back_inner @ w["between"].T) * (1 - hidden**2)
        back_seen = (back @ w["context"].T).reshape(-1, WIDTH)
        chosen = np.zeros((n, DIGIT), np.float32)
        chosen[rows, a] = 1
        for name, change in (
            ("second", inner.T @ off_second), ("second_bias", off_second.sum(0)), ("first", hidden.T @ off_first),
            ("first_bias", off_first.sum(0)), ("between", hidden.T @ back_inner), ("given", chosen.T @ back_inner),
            ("context", seen.T @ back), ("context_bias", back.sum(0)),
        ):
            change /= n
            self.moved[name] += change**2
            w[name] += rate * change / np.sqrt(self.moved[name])
        order = np.argsort(around.ravel().astype(np.int16), kind="stable")  # 16 bits sort by radix
        words = around.ravel()[order]
        begins = np.flatnonzero(np.diff(words, prepend=-1))
        change, words = np.add.reduceat(back_seen[order], begins) / n, words[begins]
        self.moved["word"][words] += change**2
        w["word"][words] += rate * change / np.sqrt(self.moved["word"][words])


class WordModel(NamedTuple):
    """A fitted network and what it takes to tell the words of a class apart."""

    network: WindowNetwork
    #: (word, n) for every word of the corpus.
    counts: DataFrame
    #: Occurrences of rare words by class.
    classes: np.ndarray
    #: The most frequent words' hashes, rising, and how often each occurs.
    common: tuple[np.ndarray, np.ndarray]


def _log_share(scores: np.ndarray, digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-probability of each row's digit, and the exponentials that all digits share in."""
    if max(scores.max(initial=0), -scores.min(initial=0)) > 80:  # their exponentials would overflow or vanish
        scores -= scores.max(axis=1, keepdims=True)
    own = scores.ravel().take(np.arange(0, scores.size, DIGIT) + digits)
    np.exp(scores, out=scores)
    return own - np.log(scores @ ONES), scores


def train_network(documents: DataFrame, batch: int = 1024, rate: float = 0.1) -> WordModel:
    """Count words and fit the network, both over all texts of ``documents`` (text)."""
    counts = _word_counts(documents)
    common, n, classes = _common_and_classes(counts)
    net = WindowNetwork(common[:FREQUENT])
    shared = documents.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = deepcopy(shared.value), 0  # a worker's tasks share the broadcast one
        for rows in batches:
            for _, block in text_blocks(rows.column("text").to_pylist()):
                numbers, around = own.windows(*block_words(block, UNSPACED))
                for i in range(0, len(numbers), batch):
                    own.learn(numbers[i : i + batch], around[i : i + batch], rate)
                seen += len(numbers)
        if seen:
            flat = np.concatenate([w.ravel() for w in own.weights.values()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat))), pa.array(flat.astype(np.float64) * seen), pa.array(np.full(len(flat), seen))],
                ["place", "weighted", "seen"],
            )

    copies = documents.select("text").mapInArrow(run, "place long, weighted double, seen long")
    rows = copies.groupBy("place").agg((F.sum("weighted") / F.sum("seen")).alias("weight")).toArrow()
    if rows.num_rows:
        flat = np.empty(rows.num_rows, np.float32)
        flat[rows["place"].to_numpy()] = rows["weight"].to_numpy()
        stops = np.cumsum([w.size for w in net.weights.values()])
        net.weights = {n: part.reshape(SHAPES[n]) for n, part in zip(SHAPES, np.split(flat, stops[:-1]))}
    order = np.argsort(common)
    return WordModel(net, counts, classes, (common[order], n[order]))


def score_texts(documents: DataFrame, model: WordModel, batch: int = 4096) -> DataFrame:
    """Return doc_id, n_words and log_likelihood, summed over all words, for every row.

    Takes ``documents`` (doc_id, text), ignoring other columns. A null, empty
    or blank text has no words and a sum of 0. A word that the corpus lacks
    counts as half an occurrence in its class.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        (model.network, np.log(model.classes + UNSEEN), model.common[0], np.log(model.common[1]))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, log_totals, common, log_counts = shared.value
        for rows in batches:
            counts, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
            rare_counts, rare_words = [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
            for _, block in text_blocks(rows.column("text").to_pylist()):
                words, bounds = block_words(block, UNSPACED)
                numbers, around = net.windows(words, bounds)
                parts = [net.predict(numbers[i : i + batch], around[i : i + batch])[0] for i in range(0, len(words), batch)]
                scores = np.concatenate([np.zeros(0), *parts])
                rare = np.flatnonzero(numbers >= FREQUENT)
                scores[rare] -= log_totals[numbers[rare] - FREQUENT]
                if len(common):
                    at = np.minimum(np.searchsorted(common, words[rare]), len(common) - 1)
                    known = common[at] == words[rare]
                    scores[rare[known]] += log_counts[at[known]]
                    rare = rare[~known]
                total = np.concatenate(([0], np.cumsum(scores)))
                counts.append(np.diff(bounds))
                sums.append(total[bounds[1:]] - total[bounds[:-1]])
                rare_counts.append(np.diff(np.searchsorted(rare, bounds)))
                rare_words.append(words[rare])
            ends = np.cumsum(np.concatenate(rare_counts)).astype(np.int32)
            rare_lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare_words).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.concatenate(counts)), pa.array(np.concatenate(sums)), rare_lists],
                ["doc_id", "n_words", "by_class", "rare"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, by_class double, rare array<long>")
    row = ["row", "doc_id", "n_words", "by_class"]
    rare = scored.withColumn("row", F.monotonically_increasing_id()).select(*row, F.explode_outer("rare").alias("rare"))
    # Texts without rare words join by their row number, which spreads them over all tasks.
    found = rare.join(model.counts, F.coalesce("rare", "row") == F.col("word"), "left")
    within = F.when(F.col("rare").isNull(), 0.0).otherwise(F.log(F.coalesce("n", F.lit(UNSEEN))))
    return found.groupBy(row).agg(F.sum(within).alias("within")).select(
        "doc_id", "n_words", (F.col("by_class") + F.col("within")).alias("log_likelihood")
    )


def run_pseudo_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a network trained on all of them; also per word."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(documents, train_network(documents)).withColumn(
        "per_word", F.col("log_likelihood") / F.nullif("n_words", F.lit(0))
    )
