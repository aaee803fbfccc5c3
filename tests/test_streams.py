"""Streaming jobs over many micro-batches, with restarts from their checkpoints.

Each job runs on the topic split into files read one per batch; part of the
files is added only after a first run, and the second run resumes from the
checkpoint. The final table must equal the single-batch result, which the
reference SQL tests pin down.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

import oracle
import streamdata
from tarmac.plans import streams
from tarmac.sources.streams import TopicSource, read_ingest_stream, read_topic_stream
from tarmac.streaming import aggregates as agg
from tarmac.streaming.events import enrich_events, event_fields, passthrough_envelopes
from tarmac.streaming.runner import run_available
from tarmac.sources.tables import table_path

N_FILES = 6


@pytest.fixture()
def topic_dir(small_dir, scratch):
    out = os.path.join(scratch, "topic")
    streamdata.split_into_files(table_path(small_dir, "topic_messages"), out, N_FILES,
                                streamdata.arrival_order, stop=4)
    return out


def add_rest(small_dir, topic_dir):
    streamdata.split_into_files(table_path(small_dir, "topic_messages"), topic_dir, N_FILES,
                                streamdata.arrival_order, start=4)


def topic(spark, path):
    return read_topic_stream(spark, TopicSource(kind="files", path=path, max_per_trigger=1))


def same(a, b):
    return oracle.spark_rows(a) == oracle.spark_rows(b)


def test_enrichment_resumes_without_loss_or_repeats(spark, small_dir, topic_dir, scratch):
    dim = streams.static_lookup(spark, small_dir)
    state = os.path.join(scratch, "state")
    first = streams.to_files(enrich_events(topic(spark, topic_dir), dim), state)
    n_first = first.count()
    add_rest(small_dir, topic_dir)
    final = streams.to_files(enrich_events(topic(spark, topic_dir), dim), state)
    assert 0 < n_first < final.count()
    assert final.groupBy("partition", "offset").count().where("count > 1").count() == 0
    assert same(final, streams.run_stream_enrichment(spark, small_dir))


@pytest.mark.parametrize("name", ["windowed", "malformed", "latest", "dedup", "countries"])
def test_stateful_jobs_resume(spark, small_dir, topic_dir, scratch, name):
    dim = streams.static_lookup(spark, small_dir)
    jobs = {
        "windowed": (lambda s: agg.windowed_status_counts(event_fields(s, keep=["timestamp"])),
                     ["window_start", "flight_status"], streams.run_stream_windowed_status_counts),
        "malformed": (agg.windowed_malformed, ["window_start"], None),
        "latest": (lambda s: agg.latest_status(event_fields(s, keep=["timestamp", "partition", "offset"])),
                   ["Passenger_ID"], streams.run_passenger_current_status),
        "dedup": (agg.first_copies, ["value"], streams.run_stream_dedup_messages),
        "countries": (lambda s: agg.country_counts(enrich_events(s, dim)),
                      ["Country_Code", "Latitude", "Longitude"], None),
    }
    build, keys, whole = jobs[name]
    state = os.path.join(scratch, "state")
    streams.to_upserts(build(topic(spark, topic_dir)), keys, state)
    add_rest(small_dir, topic_dir)
    final = streams.to_upserts(build(topic(spark, topic_dir)), keys, state)
    single = streams.to_upserts(build(topic(spark, table_path(small_dir, "topic_messages"))), keys,
                                os.path.join(scratch, "single"))
    assert same(final, single)
    if whole is not None:
        assert same(final, whole(spark, small_dir))


def test_late_messages_are_counted(spark, small_dir, topic_dir, scratch):
    add_rest(small_dir, topic_dir)
    out = streams.to_upserts(agg.windowed_status_counts(event_fields(topic(spark, topic_dir), keep=["timestamp"])),
                             ["window_start", "flight_status"], os.path.join(scratch, "w"))
    total = out.agg(F.sum("n")).first()[0]
    assert total == spark.read.parquet(table_path(small_dir, "topic_messages")).count()


def test_passthrough_envelopes_parse_back(spark, small_dir):
    out = streams.run_stream_passthrough(spark, small_dir)
    raw = spark.read.parquet(table_path(small_dir, "topic_messages")).select(
        "partition", "offset", F.col("value").cast("string").alias("v"))
    got = {(r.partition, r.offset): json.loads(r.message)["message"] for r in out.collect()}
    want = {(r.partition, r.offset): r.v for r in raw.collect()}
    assert got == want


def test_status_counts_stream_has_three_rows(spark, small_dir):
    out = {r.status: r.n for r in streams.run_stream_status_counts(spark, small_dir).collect()}
    assert set(out) == {"On Time", "Cancelled", "Delayed"}
    assert all(v >= 0 for v in out.values())


def test_passthrough_stream_is_stateless(spark, small_dir):
    stream = read_topic_stream(spark, TopicSource(kind="files", path=table_path(small_dir, "topic_messages")))
    assert passthrough_envelopes(stream).isStreaming


def test_paced_replay_publishes_in_order_once(spark, small_dir):
    out = streams.run_paced_replay(spark, small_dir, ticks=3).collect()
    n = streams.bronze(spark, small_dir).count()
    assert len(out) == n
    per_tick = {}
    for r in out:
        per_tick.setdefault(r.tick, []).append(r.seq)
    assert sorted(per_tick) == [0, 1, 2]
    assert max(per_tick[0]) <= min(per_tick[1]) and max(per_tick[1]) <= min(per_tick[2])


def test_changelog_compaction_keeps_the_table(spark, small_dir, topic_dir, scratch):
    add_rest(small_dir, topic_dir)
    def build(s):
        return agg.latest_status(event_fields(s, keep=["timestamp", "partition", "offset"]))

    compacted = streams.to_upserts(build(topic(spark, topic_dir)), ["Passenger_ID"], os.path.join(scratch, "c"),
                                   compact_every=2)
    assert any(d.startswith("base=") for d in os.listdir(os.path.join(scratch, "c", "table")))
    assert same(compacted, streams.run_passenger_current_status(spark, small_dir))


def test_feed_status_counts_resume(spark, small_dir, scratch):
    from tarmac.functions.jsontext import with_payload_fields
    from tarmac.operators.counts import unpivot_counts
    from tarmac.sinks.versioned import ChangelogTable, changelog_batches
    from tarmac import schemas

    src = table_path(small_dir, "ingest_requests")
    ingest = os.path.join(scratch, "ingest")
    streamdata.split_into_files(src, ingest, 3, lambda df: df["request_id"], stop=2)
    table = ChangelogTable(spark, os.path.join(scratch, "table"), ["status"])
    aliases = [f"__s{i}" for i in range(3)]

    def run():
        payloads = with_payload_fields(read_ingest_stream(spark, ingest, max_files=1), "body", valid="ok").where("ok")
        w = agg.feed_status_totals(payloads).writeStream.outputMode("complete").foreachBatch(
            changelog_batches(table, lambda b: unpivot_counts(b, schemas.STATUS_DOMAIN, aliases)))
        run_available(w, os.path.join(scratch, "ck"))

    run()
    streamdata.split_into_files(src, ingest, 3, lambda df: df["request_id"], start=2)
    run()
    assert same(table.read_snapshot(), streams.run_stream_status_counts(spark, small_dir))


def test_quarantine_resumes(spark, small_dir, topic_dir, scratch):
    from tarmac.streaming.quarantine import split_handler

    def run():
        w = topic(spark, topic_dir).writeStream.foreachBatch(
            split_handler(os.path.join(scratch, "q"), os.path.join(scratch, "clean")))
        run_available(w, os.path.join(scratch, "ck"))

    run()
    add_rest(small_dir, topic_dir)
    run()
    got = spark.read.schema("partition int, offset bigint, reason string, value binary").parquet(
        os.path.join(scratch, "q", "batch=*"))
    clean = spark.read.parquet(os.path.join(scratch, "clean", "batch=*"))
    assert same(got, streams.run_message_quarantine(spark, small_dir))
    total = spark.read.parquet(table_path(small_dir, "topic_messages")).count()
    assert got.count() + clean.count() == total


def test_microbatch_dispatch_sees_every_row_once(spark, small_dir, topic_dir, scratch):
    from tarmac.streaming.runner import microbatch_dispatch

    add_rest(small_dir, topic_dir)
    out = os.path.join(scratch, "batches")

    def handler(batch, batch_id):
        batch.select("partition", "offset").write.mode("overwrite").parquet(f"{out}/b={batch_id}")

    microbatch_dispatch(topic(spark, topic_dir), handler, os.path.join(scratch, "ck"))
    got = spark.read.parquet(out)
    assert got.select("b").distinct().count() == N_FILES
    want = spark.read.parquet(table_path(small_dir, "topic_messages")).select("partition", "offset")
    assert same(got.select("partition", "offset"), want)


def test_spread_file_topic_gives_the_same_events(spark, small_dir, scratch):
    dim = streams.static_lookup(spark, small_dir)
    source = TopicSource(kind="files", path=table_path(small_dir, "topic_messages"), min_partitions=8)
    spread_out = streams.to_files(enrich_events(read_topic_stream(spark, source), dim), os.path.join(scratch, "s"))
    assert same(spread_out, streams.run_stream_enrichment(spark, small_dir))


def test_stream_join_is_a_broadcast_and_scan_is_pruned(spark, small_dir, scratch):
    import contextlib
    import io

    from tarmac.streaming.runner import append_files, start

    events = enrich_events(topic(spark, table_path(small_dir, "topic_messages")), streams.static_lookup(spark, small_dir))
    query = start(append_files(events, os.path.join(scratch, "out")), os.path.join(scratch, "ck"))
    query.awaitTermination(600)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        query.explain()
    plan = buf.getvalue()
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet [" in line and "value" in line]
    assert scans and all("timestamp" not in s.split("]")[0] for s in scans)


@pytest.mark.parametrize("run", [streams.run_stream_to_silver, streams.run_stream_country_counts,
                                 streams.run_message_quarantine])
def test_jobs_go_on_from_their_state_folder(spark, small_dir, scratch, run):
    data, state = os.path.join(scratch, "data"), os.path.join(scratch, "state")
    os.makedirs(data)
    os.symlink(table_path(small_dir, "country_codes"), os.path.join(data, "country_codes.parquet"))
    messages = (table_path(small_dir, "topic_messages"), os.path.join(data, "topic_messages.parquet"), 4,
                streamdata.arrival_order)
    streamdata.split_into_files(*messages, stop=2)
    first = run(spark, data, state=state).count()
    offsets = os.path.join(state, "checkpoint", "offsets")
    batches = len([f for f in os.listdir(offsets) if f.isdigit()])
    assert run(spark, data, state=state).count() == first
    assert len([f for f in os.listdir(offsets) if f.isdigit()]) == batches  # nothing new, nothing read again
    streamdata.split_into_files(*messages, start=2)
    assert same(run(spark, data, state=state), run(spark, small_dir))


def test_backfill_delivers_what_is_missing_once(spark):
    from tarmac.plans.backfill import missing_events
    from tarmac.streaming.events import with_delivery_columns

    # Made-up messages for this test: bare NaN as a value and within strings, and values that stay unusable.
    values = [
        '{"Passenger ID":"A","First Name":NaN,"Last Name":"say \\"NaN, NaN\\" \\\\","Airport Country Code":"FR"}',
        '{"Passenger ID":"B"}', '{"Passenger ID":Infinity}', '{"Passenger ID":-NaN}', "NaN", "[NaN]", "", None,
        '{"Passenger ID":"C","Age":NaN}',
    ]
    messages = spark.createDataFrame(
        [(0, i, None if v is None else bytearray(v.encode())) for i, v in enumerate(values)],
        "partition int, offset long, value binary")
    requests = spark.createDataFrame(
        [("air_travel-0-1", "{}"), ("air_travel-0-8", "{broken"), (None, "{}"), ("air_travel-0-00", "{}")],
        "idempotency_key string, body string")
    dim = spark.createDataFrame([("FR", 46.0, 2.0, "France")], "country string, latitude double, longitude double, name string")
    found = missing_events(messages, requests, dim)
    rows = {r.offset: r for r in found.collect()}
    assert sorted(rows) == [0, 8]
    assert (rows[0].First_Name, rows[0].Last_Name) == (None, 'say "NaN, NaN" \\')
    assert rows[0].Latitude == 46.0 and rows[8].Passenger_ID == "C"
    sent = with_delivery_columns(found).selectExpr("idempotency_key", "payload AS body")
    assert missing_events(messages, requests.unionByName(sent), dim).count() == 0
