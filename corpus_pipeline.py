"""From raw documents to training tokens: clean, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.near_sets import near_sets
from tarmac.llm.overlap import benchmark_overlap
from tarmac.llm.site_lines import drop_site_lines
from tarmac.llm.toxicity import toxicity, train_toxicity
from tarmac.llm.word_pieces import encode_words
from tarmac.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a classifier fitted to the labelled ones doesn't call toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity("text", model) < 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, without the lines that their source repeats across its pages."""
    return drop_site_lines(docs, "source").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose sets of five-word n-grams agree by 80 percent."""
    surplus = near_sets(docs, size=5, percent=80).where("doc_id != component_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that share no ten words in a row with a benchmark item."""
    found = benchmark_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaked = stored(found.where(F.size("hits") > 0).select("doc_id"), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, its word-piece ids and the text they decode to."""
    return encode_words(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("site lines", drop_boilerplate),
    ("near copies", drop_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("word pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written out before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
