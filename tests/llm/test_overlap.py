import re

from tarmac.llm.overlap import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(docs, items):
    out = {}
    for doc, text in docs:
        words, hits, found = lower(text), set(), set()
        for item, passage in items:
            want = lower(passage)
            size = min(10, len(want))
            windows = {tuple(want[i : i + size]) for i in range(len(want) - size + 1)} if want else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hits.update(range(i, i + size))
                    found.add(str(item))
        out[doc] = (len(words), sorted(hits), sorted(found))
    return out


def check(spark, docs, items):
    d = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string")
    b = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["hits"], r["items"]) for r in benchmark_overlap(d, b).collect()}
    assert got == brute(docs, items)


def test_equals_brute_force(spark):
    # Made-up texts: numbered words, so that shared passages are known.
    passage = [f"w{i}" for i in range(40)]
    docs = [
        (1, " ".join(["Intro", *passage[5:15], "outro"])),
        (2, " ".join(passage[5:14])),
        (3, " ".join(passage + passage[3:20]).upper()),
        (4, "the cat - THE cat é2 sat the"),
        (5, None),
        (6, ""),
        (7, " ".join(["same"] * 30)),
        (8, ", ".join(passage[30:]) + " x " + " ".join(passage[:12])),
        (9, " ".join(f"u{i}" for i in range(30000)) + " " + " ".join(passage)),
    ]
    items = [(1, " ".join(passage)), (2, "The cat"), (3, None), (4, "..."), (5, " ".join(["same"] * 12)),
             (6, "the"), (7, " ".join(passage[:25])), (7, " ".join(passage[25:])), (10, "É2")]
    check(spark, docs, items)


def test_empty_tables(spark):
    check(spark, [], [(1, "a b")])
    check(spark, [(1, "a b")], [])
