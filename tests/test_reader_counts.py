"""Counts per feed reader: any split of its answers, several runs, and a stop in between."""

import os

import pytest

from tarmac.streaming import live

FEED = "request_id long, received_at timestamp, idempotency_key string, body string"
READS = "read_id long, reader string, after_id long, upto_id long, read_at timestamp"
STATUSES = ["On Time", "Delayed", "Cancelled", "Unknown", "On Time"]


@pytest.fixture()
def feed(spark, scratch, monkeypatch):
    monkeypatch.setattr(live, "PAGE", 4)  # so that a few made-up rows fill several pages
    rows = [(2 * i, None, None, '{"Flight_Status": "%s"}' % STATUSES[i % 5]) for i in range(20)] + [(40, None, None, "[1]")]
    for k, part in enumerate((rows[:9], rows[9:])):
        spark.createDataFrame(part, FEED).write.parquet(os.path.join(scratch, "feed", f"batch={k:012d}"))
    return scratch


def run(spark, folder, answers):
    """Log answers and count them; the stream goes on from the folder's state."""
    spark.createDataFrame([(i, *a, None) for i, a in enumerate(answers)], READS).write.mode("append").parquet(f"{folder}/reads")
    stream = spark.readStream.schema(READS).parquet(f"{folder}/reads")
    live.start_reader_counts(stream, f"{folder}/feed", f"{folder}/live", once=True)
    return {(r["reader"], r["status"]): r["n"] for r in live.read_reader_counts(spark, f"{folder}/live").collect()}


def expected(answers):
    out = {(reader, s): 0 for reader, *_ in answers for s in ("On Time", "Delayed", "Cancelled")}
    for reader, after, upto in answers:
        for i in range(20):
            if upto is not None and (after is None or 2 * i > after) and 2 * i <= upto and STATUSES[i % 5] != "Unknown":
                out[reader, STATUSES[i % 5]] += 1
    return out


def test_counts_over_several_runs(spark, feed):
    first = [("a", None, 7), ("a", 7, 20), ("b", 3, 3), ("b", 9, 5), ("c", None, None), ("d", None, 1000), ("d", None, 1000)]
    second = [("a", 20, 33), ("a", 4, 6), ("e", 38, 40)]
    assert run(spark, feed, first) == expected(first)
    assert run(spark, feed, second) == expected(first + second)


def test_adjoining_answers_equal_one(spark, feed):
    counts = run(spark, feed, [("whole", 3, 31), ("split", 3, 11), ("split", 11, 12), ("split", 12, 31)])
    assert all(n == counts["split", status] for (reader, status), n in counts.items() if reader == "whole")
