"""Aligned tokens against a plain loop over all pairs of tokens."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tarmac.llm import token_alignment
from tarmac.llm.token_alignment import Vocabularies, align, align_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up texts: odd white space, characters that need bytes, and the names of special tokens.
ODD = [None, "", " ", "  ", "\n", "a", " a", "a  b ", "▁x y", "<|endoftext|> <s> it's", "x" * 5000, "a a a", "a a a", "é\xa0é 中🙂\x00"]


def made_up_texts(n):
    rng = random.Random(1)
    return ["".join(rng.choices("ab cd  \n\t e'sé'll①12 3.,!\xa0Zßж中🙂\x85\x1c\r", k=rng.randrange(1, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabularies():
    with open(FILES[0], encoding="utf-8") as one, open(FILES[1], "rb") as other:
        return Vocabularies(one.read(), other.read())


def plain(text, v):
    """Ids of both tokenizers, their groups as text, and all links, by comparing every pair of tokens."""
    raw = " " + text if text else ""
    tokens = []
    for ids, pieces in ((v.a.encode(raw, add_special_tokens=False).ids, v.bytes_a), (v.b.encode(text or ""), v.bytes_b)):
        spans, at = [], 0
        for i in ids:
            spans.append((i, at, at + len(pieces[i].as_py())))
            at = spans[-1][2]
        if b"".join(pieces[i].as_py() for i in ids) != raw.encode():
            return [], [], "", []
        tokens.append(spans)
    a, b = tokens
    groups, begin = [], 0
    for end in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if begin <= s and e <= end) for side in tokens))
        begin = end
    return a, b, ";".join(groups), [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]


def linked(found):
    """How often each text links each pair of tokens."""
    out = defaultdict(Counter)
    for link in found.links.to_pylist():
        out[link["text"]][link["a"], link["b"]] = link["times"]
    return out


def test_alignment_equals_a_plain_loop(vocabularies):
    texts = [t or "" for t in ODD if t != "x" * 5000] + made_up_texts(600)
    found = align(texts, vocabularies)
    times = linked(found)
    for i, text in enumerate(texts):
        a, b, groups, links = plain(text, vocabularies)
        assert found.counts[i].tolist() == [len(a), len(b), groups.count(";") + bool(groups)], repr(text)
        assert found.groups[i] == groups
        assert times[i] == Counter(links)


@pytest.mark.parametrize("common", [1, 1 << 19])
def test_corpus_counts(spark, vocabularies, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON", common)  # with 1, Spark joins nearly all pairs
    texts = ODD + made_up_texts(60)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_links string").repartition(3)
    links = [plain(t, vocabularies) if t != "x" * 5000 else None for t in texts]
    long = align(["x" * 5000], vocabularies)
    links[texts.index("x" * 5000)] = (range(long.counts[0][0]), range(long.counts[0][1]), long.groups[0], list(linked(long)[0].elements()))
    holds = Counter(pair for *_, own in links for pair in set(own))
    most = Counter()
    for (a, _), n in holds.items():
        most[a] = max(most[a], n)
    rows = {r["doc_id"]: r for r in align_tokens(docs, *FILES).collect()}
    assert len(rows) == len(texts)
    for i, (a, b, groups, own) in enumerate(links):
        assert rows[i].asDict() == {
            "doc_id": i, "n_a": len(a), "n_b": len(b), "n_groups": len(groups.split(";")) if groups else 0, "n_links": len(own),
            "n_best": sum(holds[p] == most[p[0]] for p in own), "count_sum": sum(holds[p] for p in own),
            "groups_sha256": sha256(groups.encode()).hexdigest() if groups else "",
        }
    assert align_tokens(docs.limit(0), *FILES).collect() == []
