"""Date parsing, JSON decoding and display expressions on hand-made rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tarmac.functions import display, jsontext
from tarmac.functions.dates import parse_departure_date

DATE_CASES = [
    ("6/28/2022", dt.date(2022, 6, 28)),
    ("06-08-2022", dt.date(2022, 6, 8)),
    ("6-8/2022", dt.date(2022, 6, 8)),
    ("2/29/2024", dt.date(2024, 2, 29)),
    ("6/28/2022 10:15", dt.date(2022, 6, 28)),
    (" 6/28/2022", dt.date(2022, 6, 28)),
    ("6/28/22", None),
    ("2/30/2022", None),
    ("13/01/2022", None),
    ("2022-06-28", None),
    ("TBD", None),
    ("", None),
    (None, None),
]


def test_departure_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "d string")
    got = [r[0] for r in df.select(parse_departure_date("d")).collect()]
    assert got == [want for _, want in DATE_CASES]


# Made-up message texts, several deliberately broken (truncated, bare NaN, single quotes).
JSON_CASES = [
    ('{"a b":"x","c":"y"}', "x", "y"),
    ('{"a b":12.0,"c":null}', "12.0", None),
    ('{"a b":{"z":1},"c":true}', '{"z":1}', "true"),
    ('{"a b":"Zoë","c":""}', "Zoë", ""),
    ('{"A B":"x"}', None, None),
    ('{"a b":"x","c":', None, None),
    ("[1]", None, None),
    ("", None, None),
    (None, None, None),
    ('{"a b":12,"c":NaN}', None, None),
    ('{"a b":Infinity}', None, None),
    ("{'a b':'x'}", None, None),
    ('{"a b":"\\u00e9"}', "é", None),
    ('{"a b":34.00,"c":1e2}', "34.00", "1e2"),
    ('{"a b":12345678901234567890.12345678901234567890,"c":-0}', "12345678901234567890.12345678901234567890", "-0"),
    ('{"a b":"34.00, 1","c":[1.50, "1.50"]}', "34.00, 1", '[1.50,"1.50"]'),
    ('{"a b":"x","c":1,"a b":"y"}', "y", "1"),
    ('{"a b":01}', None, None),
    ('{1:"x","a b":"y"}', None, None),
    ('{"a b":"x"},{"a b":"y"}', None, None),
    ('{"a b":"x"}]', None, None),
    (' {"a b" : 7 } ', "7", None),
    ('{"a b":"say \\"5\\", 6","c":"\\\\"}', 'say "5", 6', "\\"),
    ('{"a b":"' + "1, " * 50_000 + '","c":' + "[2," * 100 + "3" + "]" * 100 + "}", "1, " * 50_000, "[2," * 100 + "3" + "]" * 100),
]


def test_json_fields(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(JSON_CASES)], "i int, t string")
    out = jsontext.with_json_fields(df, "t", {"a b": "ab", "c": "c"}).orderBy("i").collect()
    assert [(r["ab"], r["c"]) for r in out] == [(a, c) for _, a, c in JSON_CASES]


def test_json_kinds(spark):
    # Made-up bodies, some deliberately invalid.
    texts = ["", "{}", '{"a":1}', "[1]", "null", "12", '"On Time"', "nope", '{"a":NaN}', '{"a":1', None,
             '{"a":1} x', "[1] junk", " true ", '{"a":1,"a":2}', "1,2"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(jsontext.json_kind("t")).collect()]
    assert got == ["empty", "object", "object", "not_object", "not_object", "not_object", "not_object",
                   "invalid_json", "invalid_json", "invalid_json", None, "invalid_json", "invalid_json", "not_object", "object", "invalid_json"]


def test_payload_numbers(spark):
    bodies = ['{"Latitude": 1.5, "Longitude": -3}', '{"Latitude": "1.5", "Longitude": null}',
              '{"Latitude": true, "Passenger_ID": 12345}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    out = jsontext.with_payload_fields(df, "body").orderBy("i").collect()
    assert [(r["Latitude"], r["Longitude"]) for r in out] == [(1.5, -3.0), (None, None), (None, None)]
    assert out[2]["Passenger_ID"] == "12345"


def test_record_json_round_trip(spark):
    df = spark.createDataFrame([("Ab", None), ('q"uo\\te', "Zoë")], "passenger_id string, first_name string")
    out = df.select(jsontext.record_to_json(["passenger_id", "first_name"]).alias("j")).collect()
    parsed = [json.loads(r["j"]) for r in out]
    assert parsed == [{"Passenger ID": "Ab", "First Name": None}, {"Passenger ID": 'q"uo\\te', "First Name": "Zoë"}]
    assert all("NaN" not in r["j"] for r in out)


def test_envelope_keeps_null(spark):
    df = spark.createDataFrame([("raw {not json",), (None,)], "m string")
    out = [json.loads(r[0]) for r in df.select(jsontext.message_envelope("m")).collect()]
    assert out == [{"message": "raw {not json"}, {"message": None}]


def test_colors_labels_popups(spark):
    rows = [("P1", "A<b", "C&d", "Delayed"), ("P2", None, "X", "Cancelled"), ("P3", "E", "F", "On Time"),
            ("P4", "G", "H", None), ("P5", "I", "J", "on time")]
    df = spark.createDataFrame(rows, "pid string, fn string, ln string, st string")
    out = df.select(
        display.marker_color("st"), display.list_color("st"),
        display.marker_popup("pid", "fn", "ln", "st"), display.list_label("pid", "fn", "ln", "st"),
        display.default_status("st"),
    ).collect()
    assert [r[0] for r in out] == ["orange", "red", "green", "blue", "blue"]
    assert [r[1] for r in out] == ["red", "orange", "green", "green", "green"]
    assert out[0][2] == "<b>A&lt;b C&amp;d</b><br>Passenger ID: P1<br>Flight Status: Delayed"
    assert out[1][3] == "Passenger ID: P2, Name: null X, Flight Status: Cancelled"
    assert [r[4] for r in out] == ["Delayed", "Cancelled", "On Time", "Unknown", "on time"]
