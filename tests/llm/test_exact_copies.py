import random
from collections import defaultdict
from hashlib import sha256

import numpy as np

from tarmac.llm.exact_copies import _digests, _places, exact_copies, repeated_filter


def test_groups_equal_a_plain_loop(spark):
    # Made-up texts in which a third of all rows is one text, in changing case.
    rng = random.Random(3)
    texts = [None, "", "É", "é", "x" * 300_000, "X" * 300_000, " a", "a"] + [f"text {rng.randrange(300)}" for _ in range(600)]
    texts += ["Hot TEXT" if i % 2 else "hot text" for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string").repartition(5)
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[sha256((text or "").encode().lower()).hexdigest()].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), digest) for digest, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_copies(docs).collect()} == want


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "A"), (None, "a"), (None, "b"), (None, "b"), (2, "c")]
    out = exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["keep_id"]), r["group_size"]) for r in out if r["kept"]) == [("1", 3), ("2", 1), ("None", 2)]
    assert len(out) == len(rows)
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_filter_misses_no_repeated_hash(spark):
    docs = spark.createDataFrame([(i, f"text {i % 3000}") for i in range(4000)], "doc_id long, text string").repartition(4)
    digests = _digests(docs)
    found = np.unpackbits(repeated_filter(digests, 16))
    keys = digests.groupBy("key").count().toPandas()
    hit = found[_places(keys["key"].to_numpy(), 16).astype(np.int64)].reshape(2, -1).all(axis=0)
    assert hit[keys["count"] > 1].all()
    assert hit[keys["count"] == 1].mean() < 0.05
