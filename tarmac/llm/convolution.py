"""A small convolutional text classifier: filters, max pooling, one probability.

A text is a sequence of symbols, each the sum of one or more embeddings. Filters
of several widths run over all of it, in steps that may leave windows
overlapping by less than their width. Each filter's highest answer feeds a
small hidden layer and a logistic output. Memory follows the block of texts at
hand, not the table.

The network learns from every labelled text: in each pass, tasks train copies on
their own parts of the texts, and Spark averages the copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import in_filter, membership_filter
from tarmac.llm.words import text_blocks

#: Labelled texts for each copy of a network in training. Every copy costs a shuffle of what it learned.
PART = 8000
#: Parts that labelled texts fall into by their ids, so that a network can be judged on texts it hasn't seen.
FOLDS = 2
#: Bytes of text that a copy mixes before it learns from them; few labels need a good mix.
MIXED = 1 << 20


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """text, label (0 or 1) and fold (1 to FOLDS) of every labelled document, dealt evenly and in a mixed order.

    Kept on the executors' disks, since training reads it several times; the caller unpersists it.
    """
    marks = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    parts, mixed = max(1, round(marks.count() / PART)), F.xxhash64("doc_id")
    known = documents.sparkSession.sparkContext.broadcast(membership_filter(marks.select(mixed.alias("id")), "id"))

    @F.pandas_udf("boolean")
    def labelled(ids: pd.Series) -> pd.Series:
        return pd.Series(in_filter(known.value, ids.to_numpy()))

    # Only texts that may have a label are shuffled, and once: the join's parts are those of the training.
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL").where(labelled(mixed))
    return (
        texts.repartition(parts, "doc_id").join(marks.repartition(parts, "doc_id"), "doc_id").coalesce(parts)
        .sortWithinPartitions(mixed, "doc_id", "label", F.xxhash64("text"))
        .select("text", "label", (1 + F.pmod(mixed, F.lit(FOLDS))).cast("int").alias("fold"))
        .persist(StorageLevel.DISK_ONLY)
    )


def train(
    nets: list[TextConvolution], examples: DataFrame, read: Callable[[list[bytes]], list[np.ndarray]],
    passes: int = 4, rate: float = 0.05, repeats: int = 1,
) -> None:
    """Fit networks of one shape to ``examples`` (see ``labelled_texts``), whose symbols ``read`` gives.

    The first network learns from all texts, network k after it from those
    outside fold k. Texts of label 1 count ``repeats`` times. What a copy knows
    of a symbol weighs as much as the texts that taught it.
    """
    context = examples.sparkSession.sparkContext
    values = [f"v{i}" for i in range(nets[0].rows().shape[1])]
    for turn in range(passes):
        shared = context.broadcast((nets, rate * 0.6**turn))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            copies, pace = deepcopy(shared.value)  # a worker's tasks share the broadcast one
            mixer = np.random.default_rng(turn)
            for batch in batches:
                labels, folds = (batch.column(name).to_numpy() for name in ("label", "fold"))
                for first, block in text_blocks(batch.column("text").to_pylist(), MIXED):
                    symbols, own = read(block), slice(first, first + len(block))
                    order = mixer.permutation(np.repeat(np.arange(len(block)), np.where(labels[own] == 1, repeats, 1)))
                    for k, net in enumerate(copies):
                        chosen = order[folds[own][order] != k]
                        net.learn([symbols[i] for i in chosen], labels[own][chosen], pace)
            for k, net in enumerate(copies):
                taught = np.flatnonzero(net.taught)
                columns = [np.full(len(taught), k), taught, net.taught[taught], *net.rows()[taught].T.astype(np.float64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["net", "row", "taught", *values])

        schema = "net long, row long, taught long, " + ", ".join(f"{v} double" for v in values)
        mean = [(F.sum(F.col(v) * F.col("taught")) / F.sum("taught")).cast("float").alias(v) for v in values]
        learnt = examples.mapInArrow(learn, schema).groupBy("net", "row").agg(*mean).toArrow()
        whose, places = learnt["net"].to_numpy(), learnt["row"].to_numpy()
        means = np.stack([learnt[v].to_numpy() for v in values], axis=1)
        for k, net in enumerate(nets):
            net.replace_rows(places[whose == k], means[whose == k])


class TextConvolution:
    """Embeddings, filters and output of one classifier. Symbol 0 is padding and stays zero."""

    def __init__(self, symbols: int, size: int, widths: list[int], filters: int, step: int = 1, hidden: int = 16):
        rng = np.random.default_rng(7)
        normal = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
        self.widths, self.step = widths, step
        self.embedding = normal(symbols, size) * np.float32(0.3)
        self.embedding[0] = 0
        self.layers = {f"filter{w}": normal(w * size, filters) / np.float32((w * size) ** 0.5) for w in widths}
        pooled = filters * len(widths)
        self.layers |= {
            "inner": normal(pooled, hidden) / np.float32(pooled**0.5), "inner_bias": np.zeros(hidden, np.float32),
            "outer": normal(hidden) / np.float32(hidden**0.5), "outer_bias": np.zeros(1, np.float32),
        }
        #: Squared steps so far, which shorten later ones.
        self.grown = {name: np.full_like(w, 1e-6) for name, w in self.layers.items()}
        self.rows_grown = np.full(symbols, 1e-6, np.float32)
        #: How often each of ``rows()`` has learned from a text.
        self.taught = np.zeros(len(self.rows()), np.int64)

    def rows(self) -> np.ndarray:
        """All that training changes: a row for each symbol, then the layers, cut to the same width."""
        symbols = np.column_stack((self.embedding, self.rows_grown))
        flat = np.concatenate([w.ravel() for part in (self.layers, self.grown) for w in part.values()])
        return np.concatenate((symbols, np.pad(flat, (0, -len(flat) % symbols.shape[1])).reshape(-1, symbols.shape[1])))

    def replace_rows(self, places: np.ndarray, values: np.ndarray) -> None:
        """Put other values into some of ``rows()``."""
        rows = self.rows()
        rows[places] = values
        symbols, flat, at = rows[: len(self.embedding)], rows[len(self.embedding) :].ravel(), 0
        self.embedding, self.rows_grown = symbols[:, :-1].copy(), symbols[:, -1].copy()
        for part in (self.layers, self.grown):
            for name, w in part.items():
                part[name] = flat[at : at + w.size].reshape(w.shape).copy()
                at += w.size

    def _pack(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All symbols in one array with padding between texts, and each text's first window."""
        room = [-(-(len(t) + max(self.widths)) // self.step) * self.step for t in texts]
        starts = np.concatenate(([0], np.cumsum(room)))
        packed = np.zeros((starts[-1] + max(self.widths), texts[0].shape[1]), np.int64)
        for start, text in zip(starts, texts):
            packed[start : start + len(text)] = text
        return packed, starts // self.step

    def _answers(self, packed: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """All windows and the filters' answers to them; a window that reaches into the next text has none."""
        vectors = self.embedding[packed[:, 0]]
        for k in range(1, packed.shape[1]):
            vectors = vectors + self.embedding[packed[:, k]]
        seen = np.lib.stride_tricks.as_strided(
            vectors, (first[-1], width * vectors.shape[1]), (self.step * vectors.strides[0], vectors.itemsize)
        )
        answers = seen @ self.layers[f"filter{width}"]
        answers[(first[1:, None] - np.arange(1, -(-width // self.step))).ravel()] = -np.inf
        return seen, answers

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log-odds of label 1 for each text, given as (symbols, embeddings) numbers."""
        if not texts:
            return np.zeros(0, np.float32)
        packed, first = self._pack(texts)
        pooled = [np.maximum.reduceat(self._answers(packed, first, w)[1], first[:-1]) for w in self.widths]
        inner = np.maximum(np.concatenate(pooled, axis=1) @ self.layers["inner"] + self.layers["inner_bias"], 0)
        return inner @ self.layers["outer"] + self.layers["outer_bias"]

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, rate: float, batch: int = 32) -> None:
        """Lower the logistic loss with adaptive steps. Only the window that wins a pool learns from it."""
        for chosen in np.array_split(np.arange(len(texts)), max(1, round(len(texts) / batch))):
            if not len(chosen):
                continue
            packed, first = self._pack([texts[i] for i in chosen])
            pooled, winners = [], []
            for w in self.widths:
                seen, answers = self._answers(packed, first, w)
                best = np.stack([a + answers[a:b].argmax(0) for a, b in zip(first, first[1:])])
                pooled.append(np.take_along_axis(answers, best, 0))
                winners.append((best, seen[best]))
            pooled = np.concatenate(pooled, axis=1)
            raw = pooled @ self.layers["inner"] + self.layers["inner_bias"]
            inner = np.maximum(raw, 0)
            logit = inner @ self.layers["outer"] + self.layers["outer_bias"]
            error = ((1 / (1 + np.exp(-logit)) - labels[chosen]) / len(chosen)).astype(np.float32)
            back = np.outer(error, self.layers["outer"]) * (raw > 0)
            steps = {"outer": inner.T @ error, "outer_bias": error.sum(keepdims=True), "inner": pooled.T @ back, "inner_bias": back.sum(0)}
            back = back @ self.layers["inner"].T
            for k, (w, (best, seen)) in enumerate(zip(self.widths, winners)):
                kernel = self.layers[f"filter{w}"]
                own = back[:, k * kernel.shape[1] : (k + 1) * kernel.shape[1]]
                steps[f"filter{w}"] = np.einsum("bf,bfi->if", own, seen)
                moved = (own[:, :, None] * kernel.T[None]).reshape(-1, self.embedding.shape[1])
                rows = packed[(best[:, :, None] * self.step + np.arange(w)).ravel()]
                for column in rows.T:
                    np.add.at(self.taught, column, 1)
                    np.add.at(self.rows_grown, column, (moved**2).mean(1))
                    np.add.at(self.embedding, column, -rate * moved / np.sqrt(self.rows_grown[column])[:, None])
            self.embedding[0] = 0
            self.taught[len(self.embedding) :] += len(chosen)
            for name, step in steps.items():
                self.grown[name] += step**2
                self.layers[name] -= rate * step / np.sqrt(self.grown[name])
