from collections import defaultdict

from tarmac.llm.site_lines import drop_site_lines


def brute(rows, ratio, least):
    pages = defaultdict(set)
    for _, site, text in rows:
        if site is not None and text is not None:
            pages[site].add(text)
    out = {}
    for key, site, text in rows:
        if site is None or text is None:
            out[key] = text
            continue
        lines = text.split("\n")
        having = {x.strip(" "): sum(x.strip(" ") in [y.strip(" ") for y in p.split("\n")] for p in pages[site]) for x in lines}
        bad = lambda x: x.strip(" ") and having[x.strip(" ")] >= least and having[x.strip(" ")] > ratio * len(pages[site])
        kept = [x for x in lines if not bad(x)]
        out[key] = "\n".join(kept) if any(x.strip(" ") for x in kept) else text
    return out


def test_equals_brute_force(spark):
    # Made-up pages: a footer on every page, a menu on some, copies of one page, and odd rows.
    rows = [(i, "a", f"menu\n\ntext {i}\n footer ") for i in range(30)]
    rows += [(100 + i, "a", f"text {100 + i}\nfooter\nrare {i % 15}") for i in range(30)]
    rows += [(200 + i, "a", "copied page\nits second line") for i in range(50)]
    rows += [(300 + i, "b", f"menu\nsmall site {i}") for i in range(3)]
    rows += [(400, None, "footer"), (401, "a", None), (402, "a", ""), (403, "a", "footer\nfooter"), (404, "c", "x\n" * 5000)]
    table = spark.createDataFrame([(k, s, t, 1) for k, s, t in rows], "doc_id long, source string, text string, lines int")
    out = drop_site_lines(table, "source", 0.2, 5)
    assert out.columns == table.columns
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert got == brute(rows, 0.2, 5)
    assert got[5] == "\ntext 5" and got[200] == "copied page\nits second line"


def test_notice_on_few_pages_of_a_large_site(spark):
    # Made-up site: a notice on one page in fifty, and a passage that three pages share.
    rows = [("a", f"text {i}" + "\nnotice" * (i % 50 == 0) + "\nshared passage" * (i in (1, 2, 3))) for i in range(1000)]
    out = drop_site_lines(spark.createDataFrame(rows, "site string, text string"), "site")
    lines = [line for r in out.collect() for line in r["text"].split("\n")]
    assert lines.count("notice") == 0 and lines.count("shared passage") == 3 and len(lines) == 1003


def test_empty_table(spark):
    assert drop_site_lines(spark.createDataFrame([], "source string, text string"), "source").collect() == []
