"""Jobs that change stored tables: a rerun changes nothing, and what remains is consistent."""

from pyspark.sql import functions as F

import oracle
from tarmac import schemas
from tarmac.plans import erasure, lookup_update, repair
from tarmac.plans.bronze import bronze
from tarmac.plans.silver import country_lookup, silver_flights
from tarmac.session import read_text, write_text
from tarmac.sources.lookup import conform_lookup
from tarmac.sources.tables import load

FEED = "request_id long, received_at timestamp, idempotency_key string, body string"
READS = "read_id long, reader string, after_id long, upto_id long, read_at timestamp"


def test_lookup_forth_and_back(spark, small_dir, scratch):
    lines, old = bronze(spark, small_dir), country_lookup(spark, small_dir)
    new = conform_lookup(load(spark, small_dir, "country_codes_next"))
    state = lambda: oracle.spark_rows(lookup_update.read_silver(spark, scratch))
    lookup_update.apply_lookup(lines, old, scratch)
    first = state()
    assert lookup_update.apply_lookup(lines, new, scratch) > 0
    second = state()
    assert second == oracle.spark_rows(silver_flights(lines, new)) != first
    assert lookup_update.apply_lookup(lines, new, scratch) == 0
    # As if the update had stopped before its last step.
    write_text(spark, f"{scratch}/version", "0")
    assert state() == first
    lookup_update.apply_lookup(lines, new, scratch)
    assert state() == second
    lookup_update.apply_lookup(lines, old, scratch)
    assert state() == first and read_text(spark, f"{scratch}/version") == "2"


def test_quoted_texts(spark):
    # Made-up texts, some of them broken JSON.
    texts = ['{"id":"Az"}', '"Az', 'Az"', '"Az"', "Az", "", None, '""Az""']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(F.array_contains(erasure.quoted_texts(F.col("t")), "Az")).collect()]
    assert got == [True, False, False, True, False, False, None, True]


def test_gaps_are_filled_by_the_usual_value(spark):
    base = dict.fromkeys(schemas.RECORD_FIELDS, "x") | {"country_code": "FR", "departure_date": "1/2/2022"}
    made = lambda **values: tuple((base | values)[f] for f in schemas.RECORD_FIELDS)
    rows = [
        made(gender="b", age="1"), made(gender="a", age="2"), made(gender=None, age="3"),  # a tie: the first in order
        made(passenger_id="", gender=None, age="4"),  # no passenger to learn from
        made(country_code="??", age="5", gender="a"),
    ]
    lines = spark.createDataFrame(rows, schemas.all_string_schema(schemas.RECORD_FIELDS))
    dim = spark.createDataFrame([("FR", 1.0, 2.0, "France")], schemas.COUNTRY_SCHEMA)
    got = {r["age"]: (r["gender"], r["country_code"], r["repaired"]) for r in repair.silver_repaired(lines, dim).collect()}
    assert got == {"1": ("b", "FR", False), "2": ("a", "FR", False), "3": ("a", "FR", True), "5": ("a", "FR", True)}
