"""HTTP delivery from the executors, with a transport that records instead of sending."""

import glob
import json
import os

import pytest

from recording import RecordingTransport
from tarmac import schemas
from tarmac.plans import streams
from tarmac.plans.traffic import delivery_log
from tarmac.sinks.http import deliver, deliver_logged
from tarmac.sources.streams import TopicSource, read_topic_stream
from tarmac.sources.tables import table_path
from tarmac.streaming.events import (enrich_events, http_delivery, passthrough_envelopes, with_delivery_columns,
                                    with_idempotency_key)
from tarmac.streaming.runner import run_available


def recorded(folder):
    out = []
    for p in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(p, encoding="utf-8") as fh:
            out += [json.loads(line) for line in fh]
    return out


def test_stream_delivers_every_event_with_its_key(spark, small_dir, scratch):
    sent = os.path.join(scratch, "sent")
    os.makedirs(sent)
    events = enrich_events(read_topic_stream(spark, TopicSource(path=table_path(small_dir, "topic_messages"))),
                           streams.static_lookup(spark, small_dir))
    writer = with_delivery_columns(events).writeStream.foreachBatch(
        http_delivery(lambda: RecordingTransport(sent, fail_first=1), backoff=0.0))
    run_available(writer, os.path.join(scratch, "ck"))
    got = recorded(sent)
    n = spark.read.parquet(table_path(small_dir, "topic_messages")).count()
    assert len(got) == n
    keys = {g["headers"]["Idempotency-Key"] for g in got}
    assert len(keys) == n and all(k.startswith("air_travel-") for k in keys)
    assert all(set(json.loads(g["body"])) == set(schemas.PAYLOAD_FIELDS) for g in got)


def test_delivery_fails_after_bounded_retries(spark, scratch):
    df = spark.createDataFrame([("{}", "k1")], "payload string, idempotency_key string")
    with pytest.raises(Exception):
        deliver(df, lambda: RecordingTransport(scratch, fail_first=10), retries=2, backoff=0.0)
    assert recorded(scratch) == []


def test_every_request_is_logged(spark, scratch):
    sent, log = os.path.join(scratch, "sent"), os.path.join(scratch, "log")
    os.makedirs(sent)
    rows = [(0, i, f"air_travel-0-{i}", f'{{"n": {i}}}') for i in range(5)]
    df = spark.createDataFrame(rows, "partition int, offset long, idempotency_key string, payload string")
    http_delivery(lambda: RecordingTransport(sent, fail_first=1), backoff=0.0, log=log)(df, 7)
    with pytest.raises(RuntimeError, match="5 messages of batch 8"):
        deliver_logged(df, lambda: RecordingTransport(sent, fail_first=10), log, 8, retries=2, backoff=0.0)
    got = delivery_log(spark.read.parquet(log)).orderBy("batch_id").drop("first_sent_at", "last_sent_at").collect()
    assert [tuple(r) for r in got] == [(7, 5, 5, 10, 5, 5), (8, 5, 0, 15, 10, 15)]
    assert len(recorded(sent)) == 5


def test_passthrough_posts_every_envelope(spark, small_dir, scratch):
    sent = os.path.join(scratch, "sent")
    os.makedirs(sent)
    stream = read_topic_stream(spark, TopicSource(path=table_path(small_dir, "topic_messages")))
    writer = with_idempotency_key(passthrough_envelopes(stream)).writeStream.foreachBatch(
        http_delivery(lambda: RecordingTransport(sent), body_col="message", backoff=0.0))
    run_available(writer, os.path.join(scratch, "ck"))
    got = recorded(sent)
    raw = spark.read.parquet(table_path(small_dir, "topic_messages"))
    want = {f"air_travel-{r.partition}-{r.offset}": (None if r.value is None else bytes(r.value).decode("utf-8"))
            for r in raw.collect()}
    assert {g["headers"]["Idempotency-Key"]: json.loads(g["body"])["message"] for g in got} == want


def test_enrichment_service_runs_until_stopped(spark, small_dir, scratch):
    from tarmac.streaming.service import start_enrichment_service

    sent = os.path.join(scratch, "sent")
    os.makedirs(sent)
    source = TopicSource(path=table_path(small_dir, "topic_messages"))
    query = start_enrichment_service(spark, source, streams.static_lookup(spark, small_dir), os.path.join(scratch, "ck"),
                                     transport_factory=lambda: RecordingTransport(sent), table=os.path.join(scratch, "t"),
                                     interval="1 second", backoff=0.0)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    n = spark.read.parquet(table_path(small_dir, "topic_messages")).count()
    assert len(recorded(sent)) == n
    assert spark.read.parquet(os.path.join(scratch, "t")).count() == n


def test_passthrough_service_posts_envelopes(spark, small_dir, scratch):
    from tarmac.streaming.service import start_passthrough_service

    sent = os.path.join(scratch, "sent")
    os.makedirs(sent)
    query = start_passthrough_service(spark, TopicSource(path=table_path(small_dir, "topic_messages")),
                                      os.path.join(scratch, "ck"), transport_factory=lambda: RecordingTransport(sent),
                                      interval="1 second", backoff=0.0)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = recorded(sent)
    assert len(got) == spark.read.parquet(table_path(small_dir, "topic_messages")).count()
    assert all(set(json.loads(g["body"])) == {"message"} for g in got)


def test_kafka_options():
    from tarmac.sources.streams import kafka_options

    opts = kafka_options(TopicSource(kind="kafka", bootstrap_servers="broker:9092", max_per_trigger=1000,
                                     min_partitions=64, options={"kafka.security.protocol": "SSL"}))
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "air_travel", "startingOffsets": "earliest",
                    "failOnDataLoss": "true", "maxOffsetsPerTrigger": "1000", "minPartitions": "64",
                    "kafka.security.protocol": "SSL"}
    with pytest.raises(ValueError):
        kafka_options(TopicSource(kind="kafka"))


def test_kafka_write_options():
    from tarmac.sinks.topic import kafka_write_options

    assert kafka_write_options("broker:9092") == {"kafka.bootstrap.servers": "broker:9092", "kafka.acks": "all"}
    with pytest.raises(ValueError):
        kafka_write_options(None)
