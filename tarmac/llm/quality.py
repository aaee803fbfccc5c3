"""A quality score for every text from a convolutional network over its bytes.

Filters read overlapping chunks of ``CHUNK`` bytes that cover the whole text;
each filter's strongest answer counts, and together they give one probability.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.convolution import TextConvolution, labelled_texts, train
from tarmac.llm.words import text_blocks

CHUNK = 24
STEP = 8


def _bytes(raw: bytes) -> np.ndarray:
    """Symbols of a text: each byte, and how far back the same four bytes last stood, if near.

    The second shows a chunk that repeats itself, whatever its words are.
    """
    data = np.frombuffer(raw, np.uint8).astype(np.int64)
    back = np.zeros(len(data), np.int64)
    if len(data) > 4:
        four = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
        order = np.argsort(four, kind="stable")
        same = four[order[1:]] == four[order[:-1]]
        gap = order[1:] - order[:-1]
        back[order[1:][same]] = 257 + np.minimum(np.log2(gap[same]).astype(np.int64), 9)
    return np.stack((data + 1, back), axis=1)


def train_quality(documents: DataFrame, labels: DataFrame) -> TextConvolution:
    """Fit the network to all ``labels`` (doc_id, quality 0 or 1)."""
    examples = labelled_texts(documents, labels, "quality")
    net = TextConvolution(symbols=267, size=8, widths=[CHUNK], filters=32, step=STEP)
    train([net], examples, lambda block: [_bytes(raw) for raw in block])
    examples.unpersist()
    return net


def quality(text: str, net: TextConvolution) -> Column:
    """The probability that a text column's text is good; a null text is scored as an empty one."""
    shared = SparkSession.active().sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        logits = [shared.value.logits([_bytes(raw) for raw in block]) for _, block in text_blocks(texts.tolist())]
        return pd.Series(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *logits]))))

    return score(text)


def run_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents after learning from two thirds of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    net = train_quality(documents, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return documents.select("doc_id", quality("text", net).alias("score")).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
