import random
import re

import numpy as np
import pytest

from tarmac.llm.near_sets import near_sets, shingle_sets, signatures, similar_groups


def brute(docs, size, percent):
    sets = {}
    for doc, text in docs:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        k = min(size, len(words))
        sets[doc] = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {doc: (len(s), find(doc)) for doc, s in sets.items()}


def made_up_documents(seed, n):
    """Numbered words; families of copies that differ more and more."""
    rng, docs = random.Random(seed), []
    while len(docs) < n:
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([1, 3, 4, 5, 9, 30, 90, 400]))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            docs.append((len(docs), " ".join(words)))
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
            words = words[rng.randrange(2) :] or ["w"]
    return docs


ODD = [(9000, None), (9001, ""), (9002, " \n\t"), (9003, None), (9004, "A b"), (9005, "a  B"), (9006, "ä Ä"), (9007, "Ä Ä")]


@pytest.mark.parametrize("size,percent,block", [(4, 85, 1000), (5, 80, 3)])
def test_equals_brute_force(spark, size, percent, block):
    docs = made_up_documents(size, 250) + ODD
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_shingles int")
    got = near_sets(table, size, percent, block).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute(docs, size, percent)
    assert len(got) == len(docs)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for n in [*range(1, 60), 200, 1000]:
        for _ in range(20):
            base = rng.integers(0, 2**63, n, dtype=np.uint64)
            changed = base.copy()
            k = rng.integers(0, n // 8 + 1)
            changed[:k] = rng.integers(0, 2**63, k, dtype=np.uint64)
            changed = changed[rng.integers(0, n // 8 + 1) :]
            a, b = set(base.tolist()), set(changed.tolist())
            if 100 * len(a & b) >= 85 * len(a | b):
                assert np.intersect1d(signatures(np.unique(base), 85), signatures(np.unique(changed), 85)).size


def test_prefix_tree_chains():
    sets = [np.arange(i, i + 40, dtype=np.uint64) for i in range(0, 30, 3)] + [np.arange(500, 540, dtype=np.uint64)]
    assert similar_groups(sets, 85).tolist() == [0] * 10 + [10]
    assert [len(s) for s in shingle_sets([None, 'a', 'a b c d e'], 4)] == [0, 1, 2]


def test_empty_table(spark):
    assert near_sets(spark.createDataFrame([], "doc_id long, text string"), 4, 85).collect() == []
