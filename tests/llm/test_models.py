"""Held-out behaviour of the trained operators, on made-up texts."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.llm import pseudo_likelihood
from tarmac.llm.pseudo_likelihood import EDGE, FREQUENT, score_texts, train_network
from tarmac.llm.quality import quality, train_quality
from tarmac.llm.words import UNSPACED, word_hashes

WORDS = "the of and to in that is was for with tree river stone cloud table window paper garden music".split()


def made_up_rows(n):
    """Plain texts; every fourth holds an invented insult, every third is shouted junk."""
    rng, rows = random.Random(4), []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randrange(20, 200))
        bad, junk = i % 4 == 0, i % 3 == 0
        if bad:
            words[rng.randrange(len(words))] = "grubnik" + rng.choice(["", "s", "ed", "ish"])
        text = " ".join(w.upper() + "!!" if junk else w for w in words)
        rows.append((i, text, int(not junk), int(bad), "x"))
    return rows


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(made_up_rows(1200), "doc_id long, text string, quality int, toxic int, score string").cache()


@pytest.mark.parametrize("label,train,score", [("quality", train_quality, quality)])
def test_held_out_accuracy(table, label, train, score):
    model = train(table.select("doc_id", "text"), table.where("doc_id % 5 > 0").select("doc_id", label))
    right = (score("text", model) >= 0.5).cast("int") == F.col(label)
    assert table.where("doc_id % 5 = 0").agg(F.avg(right.cast("int"))).first()[0] > 0.9


@pytest.mark.parametrize("train,score", [(train_quality, quality)])
def test_odd_texts_and_no_labels(spark, table, train, score):
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    model = train(table, labels)
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100000,), ("é",)], "text string")
    scores = [r[0] for r in odd.select(score("text", model)).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


@pytest.mark.parametrize("label,train,score", [("quality", train_quality, quality)])
def test_every_label_counts(spark, label, train, score):
    # Made-up texts; those with an invented word are labelled 1 and come last in the order of hashed ids.
    last = F.row_number().over(Window.orderBy(F.xxhash64("id"))) > 12000
    rng = random.Random(3)
    plain = F.array(*[F.lit(" ".join(rng.choices(WORDS, k=9))) for _ in range(50)])
    text = F.concat(plain[(F.col("id") % 50).cast("int")], F.when(last, F.lit(" GRUBNIK!! river")).otherwise(F.lit(" cloud river")))
    docs = spark.range(12800).select(F.col("id").alias("doc_id"), text.alias("text"), last.cast("int").alias(label)).cache()
    model = train(docs.select("doc_id", "text"), docs.select("doc_id", label))
    found = docs.where(f"{label} = 1").agg(F.avg((score("text", model) >= 0.5).cast("int"))).first()[0]
    assert found > 0.9


def test_expected_words_score_higher(spark):
    # Made-up language in which every word has a fixed follower.
    rng = random.Random(2)
    follow = {w: WORDS[(i * 7 + 3) % len(WORDS)] for i, w in enumerate(WORDS)}

    def text(n):
        words = [rng.choice(WORDS)]
        while len(words) < n:
            words.append(follow[words[-1]])
        return words

    texts = [text(200) for _ in range(400)]
    mixed = [rng.sample(t, len(t)) for t in texts[:50]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    net = train_network(docs)
    other = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(mixed)] + [(99, None), (98, "")], docs.schema)
    per_word = lambda t: score_texts(t, net).agg(F.sum("log_likelihood") / F.sum("n_words")).first()[0]
    assert per_word(docs) > per_word(other) + 1
    assert {tuple(r)[1:] for r in score_texts(other, net).where("doc_id > 97").collect()} == {(0, 0.0)}
    empty = docs.limit(0)
    assert score_texts(empty, train_network(empty)).collect() == []


@pytest.mark.parametrize("counted", [FREQUENT, 200_000])
def test_rare_words_of_one_class_are_told_apart(spark, monkeypatch, counted):
    monkeypatch.setattr(pseudo_likelihood, "COUNTED", counted)  # in the first case Spark joins the rare words' counts
    # Made-up words: enough frequent ones to fill the vocabulary, and three rare ones that share a class.
    classes = np.uint64(EDGE - FREQUENT)
    common = " ".join(f"common{i}" for i in range(FREQUENT))
    names = [f"rare{i}" for i in range(20000)]
    same = [w for w, h in zip(names, word_hashes(" ".join(names), UNSPACED)) if h % classes == 7][:3]
    texts = [common] * 5 + [f"common1 {same[0]} common2"] * 3 + [f"common1 {same[1]} common2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = [(i, f"common1 {w} common2") for i, w in enumerate(same)] + [(None, "common1 common2"), (None, None)]
    out = score_texts(spark.createDataFrame(asked, docs.schema), train_network(docs)).collect()
    assert sorted(r["n_words"] for r in out) == [0, 2, 3, 3, 3]
    score = {r["doc_id"]: r["log_likelihood"] for r in out}
    assert score[0] - score[1] == pytest.approx(math.log(3), abs=1e-4)
    assert score[1] - score[2] == pytest.approx(math.log(2), abs=1e-4)


@pytest.mark.parametrize("label,train,score", [("quality", train_quality, quality)])
def test_scores_do_not_depend_on_other_texts(table, label, train, score):
    model = train(table.select("doc_id", "text"), table.select("doc_id", label))
    few = table.where("doc_id < 60").select("doc_id", "text")
    runs = [few.repartition(n, "doc_id").select("doc_id", score("text", model).alias("s")).toPandas() for n in (1, 7, 60)]
    one, *others = [run.set_index("doc_id")["s"].sort_index() for run in runs]
    for other in others:
        assert np.abs(one - other).max() < 1e-5
