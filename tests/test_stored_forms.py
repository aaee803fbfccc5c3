"""Streams give the same rows however their table is stored, and the JSON check is strict."""

import json
import os

import oracle
import pytest
from streamdata import split_into_files

from tarmac.functions.jsontext import is_json_object, is_strict_json
from tarmac.plans import streams
from tarmac.sources.tables import table_path
from tarmac.streaming import aggregates


@pytest.fixture(scope="module")
def folder_tables(small_dir, tmp_path_factory):
    """The small tables, each a folder of several Parquet files under its usual name."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name, order in [("topic_messages", "offset"), ("ingest_requests", "request_id"), ("country_codes", "country")]:
        split_into_files(table_path(small_dir, name), table_path(out, name), 3, lambda df, order=order: df[order])
    return out


@pytest.mark.parametrize(
    "job",
    [streams.run_stream_enrichment, streams.run_stream_status_counts, streams.run_serving_feed, streams.run_stream_windowed_status_counts],
    ids=lambda job: job.__name__,
)
def test_folder_and_file_give_the_same_rows(spark, small_dir, folder_tables, job):
    want = oracle.spark_rows(job(spark, small_dir))
    assert want and oracle.spark_rows(job(spark, folder_tables)) == want


def test_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="does not exist|FileNotFound"):
        streams.topic_stream(spark, scratch)


def test_windows_count_messages_of_late_files(spark, small_dir, scratch):
    # One file per topic partition, read one at a time, so most messages come hours late.
    path = table_path(scratch, "topic_messages")
    split_into_files(table_path(small_dir, "topic_messages"), path, 6, lambda df: df["partition"])
    counted = streams.to_upserts(
        aggregates.windowed_malformed(streams.topic_stream(spark, scratch, max_per_trigger=1)),
        ["window_start"],
        os.path.join(scratch, "state"),
    )
    messages = spark.read.parquet(path).count()
    assert counted.groupBy().sum("messages").first()[0] == messages


def test_json_check_equals_a_strict_parser(spark):
    # Made-up texts: glued, trailing and unfinished values, and ones that try to close the wrapper.
    texts = [
        "{}", " {\"a\": 1} ", "{\"a\":1}{\"b\":2}", "{\"a\":1}}", "12 34", "1,2", "[1,2]", "null", "true", "\"x\"", "", " ", "NaN",
        "{'a':1}", "{\"a\":NaN}", "1],[2", "1],0]", "]", "[", "{\"a\":[1,{\"b\":null}]}", "{\"a\":1},", "word", "-0.5e3", "01", "\"a\nb\"",
    ]

    def refuse(token):
        raise ValueError(token)

    def kind(text):
        try:
            return True, isinstance(json.loads(text, parse_constant=refuse), dict)
        except ValueError:
            return False, False

    table = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = {r[0]: (r[1], r[2]) for r in table.select("t", is_strict_json("t"), is_json_object("t")).collect()}
    assert got == {t: kind(t) for t in texts} | {None: (False, False)}
