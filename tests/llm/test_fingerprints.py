import random

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm.fingerprints import INNER, SPAN, alike, fingerprint, likeness, syncmers, text_fingerprints


def made_up_text(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(n))


def test_anchors_do_not_depend_on_context():
    passage = made_up_text(1, 200).encode()
    alone, at = syncmers(np.frombuffer(passage, np.uint8))
    inside, _ = syncmers(np.frombuffer(b"before " + passage + b" after", np.uint8))
    assert set(alone) <= set(inside)
    assert np.diff(at).max() <= SPAN - INNER + 1  # no gap without an anchor


def test_likeness_follows_the_shared_part():
    a, b = made_up_text(1, 2000), made_up_text(2, 2000)
    half = a[: len(a) // 2] + b[: len(a) // 2]
    one, two, mixed, moved = text_fingerprints([a, b, half, a[len(a) // 2 :] + a[: len(a) // 2]])
    assert alike(one, one) == 1 and alike(one, two) < 0.05
    assert 0.3 < alike(one, mixed) < 0.7
    assert alike(one, moved) < 0.8


def test_few_changes_in_a_long_text_show():
    words = made_up_text(1, 20000).split()
    for i in range(100, 20000, 200):  # 100 of 20,000 words
        words[i] = "changed"
    one, other = text_fingerprints([made_up_text(1, 20000), " ".join(words)])
    assert 0.95 < alike(one, other) < 1


def test_short_and_long_texts_compare_by_their_anchors():
    text = made_up_text(3, 8000)
    sets = [set(syncmers(np.frombuffer(t.encode(), np.uint8))[0].tolist()) for t in (text, text[: len(text) // 4])]
    jaccard = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    assert abs(alike(*text_fingerprints([text, text[: len(text) // 4]])) - 2 * jaccard / (1 + jaccard)) < 0.1


def test_odd_texts(spark):
    texts = [None, "", "a", "b", "short text", "é" * 40, "x" * 200000, "same", "same"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    marks = [r[0] for r in table.orderBy("doc_id").select(fingerprint("text")).collect()]
    assert marks == text_fingerprints(texts)
    assert marks[0] == marks[1] and marks[2] != marks[3] and marks[7] == marks[8]
    assert alike(marks[0], marks[1]) == 1 and alike(marks[0], marks[2]) == 0
    scores = table.select(likeness(fingerprint("text"), fingerprint(F.lit("a")))).collect()
    assert all(0 <= s[0] <= 1 for s in scores)
