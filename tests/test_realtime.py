"""One command for both sides of the stream: stopped midway, and started again."""

import glob
import json
import os
from collections import Counter

from recording import RecordingTransport
from tarmac.plans import bronze, silver
from tarmac.streaming.realtime import read_delivered, start_realtime


def test_a_stop_in_between_loses_and_repeats_nothing(spark, small_dir, scratch):
    landed = bronze.bronze(spark, small_dir)
    state, sent = os.path.join(scratch, "state"), os.path.join(scratch, "sent")
    os.mkdir(sent)
    begin = lambda: start_realtime(spark, landed, silver.country_lookup(spark, small_dir), state, lambda: RecordingTransport(sent),
                                   rows_per_tick=300, interval="0 seconds", log=os.path.join(scratch, "log"))
    running = begin()
    while running.delivery.lastProgress is None or not os.path.isdir(f"{state}/delivered"):
        running.publisher.awaitTermination(1)
    running.stop()
    begin().wait(until_done=True)
    want = Counter(r["passenger_id"] for r in landed.collect())
    assert Counter(r["Passenger_ID"] for r in read_delivered(spark, state).collect()) == want
    keys = {}
    for path in glob.glob(f"{sent}/*.jsonl"):
        for row in map(json.loads, open(path, encoding="utf-8")):
            keys[json.dumps(row["headers"], sort_keys=True)] = json.loads(row["body"])["Passenger_ID"]
    assert Counter(keys.values()) == want  # a request made again after the stop has the same key
    assert spark.read.parquet(os.path.join(scratch, "log")).count() >= sum(want.values())
