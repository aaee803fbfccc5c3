"""Jobs without a fixed SQL answer, checked by brute force, round trips and bounds."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions.dates import parse_departure_date
from tarmac.operators.cleaning import dedup_rows, records
from tarmac.operators.enrich import geo_join_anti, geo_join_inner, geo_join_left
from tarmac.plans import bronze, reports, silver, streams
from tarmac.sources.tables import table_path


def _union_find_clusters(rows):
    parent = {r["seq"]: r["seq"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by = {}
    for r in rows:
        keys = []
        if r["passenger_id"] is not None:
            keys.append(("p", r["passenger_id"]))
        if r["fn"] is not None and r["ln"] is not None and r["day"] is not None:
            keys.append(("n", r["fn"].strip().lower(), r["ln"].strip().lower(), r["day"]))
        for k in keys:
            if k in first_by:
                union(first_by[k], r["seq"])
            else:
                first_by[k] = r["seq"]
    return {s: find(s) for s in parent}


def test_record_clusters_match_union_find(spark, small_dir):
    lines = bronze.run_filtered_file_scan(spark, small_dir).select(
        "seq", "passenger_id", F.col("first_name").alias("fn"), F.col("last_name").alias("ln"),
        parse_departure_date("departure_date").alias("day")).collect()
    want = _union_find_clusters([r.asDict() for r in lines])
    got = {r.seq: r.cluster for r in reports.run_record_clusters(spark, small_dir).collect()}
    assert got == want
    assert all(c <= s for s, c in got.items())


def test_clusters_on_a_hot_key(spark):
    # Made-up lines: one passenger id on 500 lines, plus a chain through names.
    rows = [(i, "HOT", f"n{i}", "x", None) for i in range(500)]
    rows += [(1000, "A", "Kim", "Lee", "1/2/2022"), (1001, "B", " kim", "LEE ", "01-02-2022"),
             (1002, "B", None, None, None), (1003, None, None, None, None)]
    df = spark.createDataFrame(rows, "seq long, passenger_id string, first_name string, last_name string, d string")
    from tarmac.operators.clusters import connected_components

    def norm(c):
        return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))

    nodes = df.select("seq", "passenger_id", norm("first_name").alias("fn"), norm("last_name").alias("ln"),
                      parse_departure_date("d").alias("day"))
    got = {r.seq: r.cluster for r in connected_components(nodes, "seq", [["passenger_id"], ["fn", "ln", "day"]]).collect()}
    assert {got[i] for i in range(500)} == {0}
    assert got[1000] == got[1001] == got[1002] == 1000
    assert got[1003] == 1003


def test_approx_distinct_within_bound(spark, mid_dir):
    est = {r.country_code: (r.flights, r.passengers_est)
           for r in reports.run_approx_distinct_passengers(spark, mid_dir).collect()}
    exact = {r.country_code: (r.flights, r.passengers) for r in reports.run_country_flight_counts(spark, mid_dir).collect()}
    assert est.keys() == exact.keys()
    for k, (flights, p_est) in est.items():
        assert flights == exact[k][0]
        assert abs(p_est - exact[k][1]) <= 0.05 * exact[k][1]


def test_approx_daily_distinct_within_bound(spark, mid_dir):
    events = streams.event_fields(spark.read.parquet(table_path(mid_dir, "topic_messages")), keep=["timestamp"])
    exact = {r.day: (r.m, r.p) for r in events.groupBy(streams.agg.utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("m"), F.countDistinct("Passenger_ID").alias("p")).collect()}
    got = {r.day: (r.messages, r.passengers_est) for r in streams.run_approx_daily_distinct_passengers(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    for d, (m, p) in got.items():
        assert m == exact[d][0]
        assert abs(p - exact[d][1]) <= 0.05 * exact[d][1]


def test_top_countries_cover_heavy_codes(spark, mid_dir):
    events = streams.event_fields(spark.read.parquet(table_path(mid_dir, "topic_messages"))).where(
        F.col("Country_Code").isNotNull())
    counts = {r.Country_Code: r["count"] for r in events.groupBy("Country_Code").count().collect()}
    total = sum(counts.values())
    got = {r.Country_Code: r.messages_est for r in streams.run_approx_top_countries_stream(spark, mid_dir).collect()}
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[c] >= 0.009 * total for c in got)
    assert all(abs(v - counts[c]) <= 0.05 * counts[c] for c, v in got.items())


def test_topic_publish_round_trip(spark, small_dir):
    msgs = streams.run_topic_publish(spark, small_dir)
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    assert {r.topic for r in msgs.select("topic").distinct().collect()} == {"air_travel"}
    back = sorted(
        (r.seq, tuple(json.loads(bytes(r.value).decode("utf-8"))[schemas.CSV_HEADERS[f]] for f in schemas.RECORD_FIELDS))
        for r in msgs.collect())
    want = sorted((r.seq, tuple(r[f] for f in schemas.RECORD_FIELDS)) for r in bronze.bronze(spark, small_dir).collect())
    assert back == want


def test_dedup_is_idempotent(spark, small_dir):
    once = dedup_rows(records(bronze.bronze(spark, small_dir)))
    assert dedup_rows(once).count() == once.count()


def test_inner_and_anti_joins_partition_cleaned_records(spark, small_dir):
    cleaned = silver.cleaned_records(bronze.bronze(spark, small_dir))
    dim = silver.country_lookup(spark, small_dir)
    n = cleaned.count()
    assert geo_join_inner(cleaned, dim).count() + geo_join_anti(cleaned, dim).count() == n
    assert geo_join_left(cleaned, dim, "country_code").count() == n


def _plan(df):
    """The executed plan; for an adaptive plan, its final part only."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_silver_plan_is_one_shuffle_and_a_broadcast(spark, small_dir):
    df = silver.run_silver_flights(spark, small_dir)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 1


def test_running_counts_do_not_window_over_all_rows(spark, small_dir):
    df = reports.run_running_status_counts(spark, small_dir)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("__range" in line for line in windows)


@pytest.mark.parametrize("run", [ streams.run_stream_enrichment])
def test_json_jobs_stay_in_the_jvm(spark, small_dir, run):
    df = run(spark, small_dir)
    df.collect()
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_lookup_audit_on_made_up_rows(spark):
    # Made-up lookup rows, one per kind of problem.
    rows = [("US", 37.0, -96.0, "ok"), ("FR", None, 2.0, "no lat"), ("XX", 91.0, 0.0, "lat"),
            ("YY", 0.0, -181.0, "lon"), ("us", 1.0, 1.0, "lower"), ("AB\n", 1.0, 1.0, "newline"),
            ("DD", 1.0, 1.0, "dup 1"), ("DD", 1.0, 1.0, "dup 2"), (None, 1.0, 1.0, "null code")]
    dim = spark.createDataFrame(rows, "country string, latitude double, longitude double, name string")
    got = {(r.country, r.issue) for r in reports.lookup_audit(dim).collect()}
    assert got == {("FR", "missing_coordinates"), ("XX", "latitude_out_of_range"), ("YY", "longitude_out_of_range"),
                   ("us", "bad_code"), ("AB\n", "bad_code"), ("DD", "duplicate_code"), (None, "bad_code")}


def test_broadcast_only_when_proven_small(spark):
    from tarmac.operators import enrich

    small = spark.createDataFrame([("US", 1.0)], "country string, latitude double")
    many = spark.range(20).selectExpr("cast(id as string) as country")
    wide = spark.createDataFrame([("X" * 5000,)], "country string")
    fact = spark.createDataFrame([("US",)], "country string")

    def broadcasts(side, **kw):
        joined = fact.join(enrich.bounded_broadcast(side, **kw), "country")
        return "broadcast" in joined._jdf.queryExecution().analyzed().toString().lower()

    assert broadcasts(small)
    assert not broadcasts(many, max_rows=10)
    assert not broadcasts(wide, max_bytes=1000)


def test_schema_report_lists_bronze_columns(spark, small_dir):
    report = bronze.run_schema_report(spark, small_dir).orderBy("position").collect()
    assert [r.column_name for r in report] == schemas.BRONZE_COLUMNS
    types = {r.column_name: r.data_type for r in report}
    assert types["seq"] in ("int", "bigint") and types["passenger_id"] == "string"
    assert all(r.nullable for r in report)


def test_a_long_chain_of_lines_is_one_cluster(spark):
    from tarmac.operators.clusters import connected_components

    # Line i shares one key with the line before it and another with the line after it.
    lines = [(i, f"a{i // 2}", f"b{(i + 1) // 2}") for i in range(1000)] + [(5000, None, None)]
    nodes = spark.createDataFrame(lines, "seq long, a string, b string")
    got = {r.seq: r.cluster for r in connected_components(nodes, "seq", [["a"], ["b"]]).collect()}
    assert got == {i: 0 for i in range(1000)} | {5000: 5000}
