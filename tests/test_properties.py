"""Randomised checks of the date parser and JSON field extraction against plain Python.

Each example is a batch of generated inputs evaluated in one Spark job and
compared row by row with a direct Python statement of the same rule.
"""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.functions.dates import parse_departure_date
from tarmac.functions.jsontext import with_json_fields

ASCII_SPACE = "[ \t\n\x0b\f\r]"
DATE_RE = re.compile(rf"^{ASCII_SPACE}*([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})([^0-9]|$)")


def python_departure_day(text):
    if text is None:
        return None
    m = DATE_RE.match(text.replace("-", "/"))
    if not m:
        return None
    month, day, year = (int(x) for x in m.group(1).split("/"))
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


date_part = st.one_of(st.integers(0, 40).map(str), st.integers(0, 40).map(lambda n: f"{n:02d}"))
year_part = st.one_of(st.integers(0, 2100).map(lambda n: f"{n:04d}"), st.integers(0, 99).map(str))
sep = st.sampled_from(["/", "-"])
date_like = st.builds(
    lambda pre, m, s1, d, s2, y, post: f"{pre}{m}{s1}{d}{s2}{y}{post}",
    st.sampled_from(["", " ", "  ", "\t", "x"]), date_part, sep, date_part, sep, year_part,
    st.sampled_from(["", " 10:15", "T", "0", "/", ":", " junk"]),
)
dates = st.lists(st.one_of(date_like, st.text(alphabet="0123456789/- :aT", max_size=14), st.none()),
                 min_size=1, max_size=200)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(dates)
def test_departure_day_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d string")
    got = [r[0] for r in df.orderBy("i").select(parse_departure_date("d")).collect()]
    assert got == [python_departure_day(v) for v in values]


KEYS = ["Passenger ID", "First Name", "passenger id", "Flight Status"]
scalars = st.one_of(
    st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=8),
    st.integers(-10**6, 10**6), st.sampled_from([34.0, 12.5, -0.25]), st.booleans(), st.none(),
)
values = st.one_of(scalars, st.lists(st.integers(0, 9), max_size=3), st.dictionaries(st.sampled_from(["z", "y"]), st.integers(0, 9), max_size=2))
objects = st.dictionaries(st.sampled_from(KEYS), values, max_size=4)


def corrupt(text, how):
    """Deliberately break a generated JSON text (made up for the test)."""
    if how == "truncate":
        return text[: max(0, len(text) - 2)]
    if how == "nan" and text.endswith("}") and len(text) > 2:
        return text[:-1] + ', "n": NaN}'
    if how == "array":
        return "[" + text + "]"
    return text


docs = st.lists(st.tuples(objects, st.sampled_from(["none", "none", "none", "truncate", "nan", "array"])),
                min_size=1, max_size=150)


def python_field(text, key):
    try:
        v = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(v, dict) or v.get(key) is None:
        return None
    x = v[key]
    if isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(docs)
def test_json_fields_match_python(spark, items):
    texts = [corrupt(json.dumps(obj, ensure_ascii=bool(i % 2)), how) for i, (obj, how) in enumerate(items)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    names = {k: f"f{j}" for j, k in enumerate(KEYS)}
    out = with_json_fields(df, "t", names).orderBy("i").collect()
    for row, text in zip(out, texts):
        assert [row[n] for n in names.values()] == [python_field(text, k) for k in KEYS], text


texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab &<>;\"'é")), max_size=8))
people = st.lists(st.tuples(texts, texts, texts, st.one_of(texts, st.sampled_from(["On Time", "Cancelled", "Delayed"]))),
                  min_size=1, max_size=100)


def python_popup(pid, first, last, status):
    def esc(v):
        v = "null" if v is None else v
        return v.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")

    return f"<b>{esc(first)} {esc(last)}</b><br>Passenger ID: {esc(pid)}<br>Flight Status: {esc(status)}"


def python_label(pid, first, last, status):
    def show(v):
        return "null" if v is None else v

    return f"Passenger ID: {show(pid)}, Name: {show(first)} {show(last)}, Flight Status: {show(status)}"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(people)
def test_popups_and_labels_match_python(spark, rows):
    from tarmac.functions.display import list_label, marker_popup

    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, pid string, fn string, ln string, st string")
    out = df.orderBy("i").select(marker_popup("pid", "fn", "ln", "st"), list_label("pid", "fn", "ln", "st")).collect()
    assert [tuple(r) for r in out] == [(python_popup(*r), python_label(*r)) for r in rows]
