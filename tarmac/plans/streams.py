"""Streaming jobs, run over everything the topic or the feed holds now.

Each ``run_*`` function starts its Structured Streaming query, processes all
available input (``availableNow``), waits for it, and returns the query's output
table as a batch DataFrame. Checkpoint and output lie in the folder ``state``:
called again with the same one, a job reads only what has arrived since. Without
one it starts anew, in a fresh folder under the session's checkpoint folder.
Deployed continuously, the same transformations run on a processing-time trigger
against Kafka (``tarmac.streaming.service``, ``tarmac.sources.streams.TopicSource``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions.dates import parse_departure_date
from tarmac.functions.jsontext import with_payload_fields
from tarmac.operators.cleaning import drop_null_rows, project_columns
from tarmac.operators.counts import unpivot_counts
from tarmac.operators.enrich import geo_join_inner
from tarmac.plans.bronze import BRONZE_CTE, bronze
from tarmac.plans.feed import escape_html_sql, json_field_sql, json_object_sql, strict_json_sql
from tarmac.plans.silver import DEPARTURE_DAY_SQL, country_lookup
from tarmac.plans.topic import DECODED_CTE, decode_records
from tarmac.session import list_dirs, new_state_dir, path_exists
from tarmac.sinks.topic import publish
from tarmac.sinks.versioned import ChangelogTable, changelog_batches
from tarmac.sources.streams import TopicSource, read_answer_stream, read_ingest_stream, read_topic_stream
from tarmac.sources.tables import table_path
from tarmac.streaming import aggregates as agg
from tarmac.streaming.events import enrich_events, event_fields, live_markers, passthrough_envelopes
from tarmac.streaming.feed import read_feed_stream, start_feed_writer
from tarmac.streaming.live import read_reader_counts, start_reader_counts
from tarmac.streaming.quarantine import split_handler
from tarmac.streaming.realtime import read_delivered, start_realtime
from tarmac.streaming.runner import append_files, run_available


def topic_stream(spark: SparkSession, data_dir: str, max_per_trigger: int | None = None) -> DataFrame:
    """The stored topic of a data folder, read as a stream from the start."""
    source = TopicSource(kind="files", path=table_path(data_dir, "topic_messages"), max_per_trigger=max_per_trigger)
    return read_topic_stream(spark, source)


def static_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup, read once and cached for every micro-batch."""
    return country_lookup(spark, data_dir).cache()


def to_files(stream: DataFrame, state: str) -> DataFrame:
    """Run an append stream into an exactly-once Parquet sink and read the sink."""
    spark = stream.sparkSession
    run_available(append_files(stream, f"{state}/out"), f"{state}/checkpoint")
    if not path_exists(spark, f"{state}/out/_spark_metadata"):
        # No micro-batch ran: the input held nothing yet.
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(f"{state}/out")


# Micro-batches between compactions of a changelog table.
COMPACT_EVERY = 20


def to_upserts(stream: DataFrame, keys: list[str], state: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Run an update-mode aggregate into a keyed changelog table and read it merged."""
    spark = stream.sparkSession
    table = ChangelogTable(spark, f"{state}/table", keys)
    writer = stream.writeStream.outputMode("update").foreachBatch(changelog_batches(table, compact_every=compact_every))
    run_available(writer, f"{state}/checkpoint")
    current = table.read(stream.schema)
    return current if current is not None else spark.createDataFrame([], stream.schema)


# --- per-message streams ------------------------------------------------------

def run_stream_enrichment(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Enriched events as delivered (the delivery table of the stream)."""
    events = enrich_events(topic_stream(spark, data_dir), static_lookup(spark, data_dir))
    return to_files(events, state or new_state_dir(spark, "stream-enrichment"))


def run_stream_passthrough(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Every message unparsed, wrapped as {"message": text}, as delivered."""
    return to_files(passthrough_envelopes(topic_stream(spark, data_dir)), state or new_state_dir(spark, "passthrough"))


def run_live_map_markers(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Map markers from the enriched stream: coordinates, status colour and escaped popup."""
    events = enrich_events(topic_stream(spark, data_dir), static_lookup(spark, data_dir))
    return to_files(live_markers(events), state or new_state_dir(spark, "live-markers"))


def run_message_quarantine(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Quarantined messages with their reasons (clean ones go to a side topic)."""
    state = state or new_state_dir(spark, "quarantine")
    writer = topic_stream(spark, data_dir).writeStream.foreachBatch(
        split_handler(f"{state}/quarantine", f"{state}/clean"))
    run_available(writer, f"{state}/checkpoint")
    schema = "partition int, offset bigint, reason string, value binary"
    if not any(d.startswith("batch=") for d in list_dirs(spark, f"{state}/quarantine")):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{state}/quarantine/batch=*")


def run_stream_to_silver(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """The silver rules applied to the topic as a stream, each record once."""
    fields = schemas.RECORD_FIELDS
    recs = decode_records(topic_stream(spark, data_dir), keep=[]).select(*fields)
    # The stream remembers a digest of every record, not its text.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
    complete = drop_null_rows(recs, fields).withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")
    parsed = complete.withColumn("departure_date", parse_departure_date("departure_date"))
    joined = geo_join_inner(parsed, static_lookup(spark, data_dir))
    silver = project_columns(joined, schemas.SILVER_COLUMNS)
    return to_files(silver, state or new_state_dir(spark, "stream-silver"))


def run_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze into a file topic, one JSON message per row, and read it back."""
    target = new_state_dir(spark, "topic") + "/air_travel"
    publish(bronze(spark, data_dir), target, kind="files", keep=["seq"])
    return spark.read.parquet(target).select("seq", "topic", "key", "value")


# --- stateful streams -----------------------------------------------------------

def run_stream_country_counts(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Running count of enriched events per country code, with coordinates."""
    events = enrich_events(topic_stream(spark, data_dir), static_lookup(spark, data_dir))
    out = to_upserts(agg.country_counts(events), ["Country_Code", "Latitude", "Longitude"],
                     state or new_state_dir(spark, "country-counts"))
    return out.select("Country_Code", "messages", "Latitude", "Longitude")


def run_stream_unmatched_codes(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Streamed events per country code that matches no lookup entry."""
    events = enrich_events(topic_stream(spark, data_dir), static_lookup(spark, data_dir), matched="matched")
    return to_upserts(agg.unmatched_code_counts(events), ["Country_Code"], state or new_state_dir(spark, "unmatched-codes"))


def run_approx_top_countries_stream(spark: SparkSession, data_dir: str, share: float = 0.01,
                                    state: str | None = None) -> DataFrame:
    """Codes holding at least ``share`` of the non-null-code events, with counts."""
    events = event_fields(topic_stream(spark, data_dir))
    counts = to_upserts(agg.code_counts(events), ["Country_Code"], state or new_state_dir(spark, "top-countries"))
    total = counts.agg(F.sum("messages")).first()[0] or 0
    return counts.where(F.col("messages") >= F.lit(share * total)).select(
        "Country_Code", F.col("messages").cast("double").alias("messages_est"))


def run_approx_daily_distinct_passengers(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Messages (exact) and an HLL++ estimate of distinct passengers per UTC day of the stream."""
    events = event_fields(topic_stream(spark, data_dir), keep=["timestamp"])
    out = to_upserts(agg.daily_distinct_passengers(events), ["day"], state or new_state_dir(spark, "daily-passengers"))
    return out.select("day", "messages", F.col("passengers_est").cast("double").alias("passengers_est"))


def run_stream_windowed_status_counts(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Messages per five-minute event-time window and flight status, late data included."""
    events = event_fields(topic_stream(spark, data_dir), keep=["timestamp"])
    return to_upserts(agg.windowed_status_counts(events), ["window_start", "flight_status"],
                      state or new_state_dir(spark, "windowed-status"))


def run_stream_malformed_rate(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Messages and unusable messages per five-minute window of message time."""
    out = to_upserts(agg.windowed_malformed(topic_stream(spark, data_dir)), ["window_start"],
                     state or new_state_dir(spark, "malformed-rate"))
    return out.select("window_start", "window_end", "messages", "unusable",
                      (F.col("unusable") / F.col("messages")).alias("unusable_share"))


def run_stream_dedup_messages(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """One message per distinct value (the earliest) with its number of copies."""
    return to_upserts(agg.first_copies(topic_stream(spark, data_dir)), ["value"], state or new_state_dir(spark, "dedup"))


def run_passenger_current_status(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Each passenger's latest streamed status, kept as a table keyed by passenger id."""
    events = event_fields(topic_stream(spark, data_dir), keep=["timestamp", "partition", "offset"])
    return to_upserts(agg.latest_status(events), ["Passenger_ID"], state or new_state_dir(spark, "passenger-status"))


# --- feed streams -----------------------------------------------------------------

def ingest_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return read_ingest_stream(spark, table_path(data_dir, "ingest_requests"), max_files)


def run_stream_status_counts(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Known-status counts over delivered payloads, kept current per batch."""
    payloads = with_payload_fields(ingest_stream(spark, data_dir), "body", valid="__ok").where("__ok")
    return to_status_counts(payloads, state or new_state_dir(spark, "feed-status"))


def to_status_counts(payloads: DataFrame, state: str) -> DataFrame:
    """Run a stream of payloads into the current counts of the known statuses, and read them."""
    spark = payloads.sparkSession
    domain = schemas.STATUS_DOMAIN
    aliases = [f"__s{i}" for i in range(len(domain))]
    table = ChangelogTable(spark, f"{state}/table", ["status"])
    writer = agg.feed_status_totals(payloads).writeStream.outputMode("complete").foreachBatch(
        changelog_batches(table, lambda b: unpivot_counts(b, domain, aliases)))
    run_available(writer, f"{state}/checkpoint")
    current = table.read_snapshot()
    if current is None:
        return spark.createDataFrame([(s, 0) for s in domain], "status string, n bigint")
    return current


def run_serving_feed(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Feed the ingest log into the durable feed, then drain it with one reader."""
    state = state or new_state_dir(spark, "serving-feed")
    writer = start_feed_writer(ingest_stream(spark, data_dir), f"{state}/feed")
    run_available(writer, f"{state}/writer-checkpoint")
    reader = read_feed_stream(spark, f"{state}/feed")
    return to_files(reader, f"{state}/reader").orderBy("request_id")


def run_live_status_counts(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Per feed reader, how many rows of each known status it has received so far."""
    state = state or new_state_dir(spark, "reader-counts")
    run_available(start_feed_writer(ingest_stream(spark, data_dir), f"{state}/feed"), f"{state}/writer-checkpoint")
    answers = read_answer_stream(spark, table_path(data_dir, "feed_reads"))
    start_reader_counts(answers, f"{state}/feed", f"{state}/live", once=True)
    return read_reader_counts(spark, f"{state}/live")


def run_realtime_run(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Publish bronze to the topic while a stream enriches and delivers it; return what was delivered."""
    state = state or new_state_dir(spark, "realtime")
    landed = bronze(spark, data_dir)
    start_realtime(spark, landed, country_lookup(spark, data_dir), state, rows_per_tick=250_000, interval="0 seconds").wait(until_done=True)
    return read_delivered(spark, state)


# --- reference SQL (DuckDB, over the stored tables as views) -----------------
# Each streaming job's final table equals a batch query over the whole topic.

_TEXT = "decode(value)"
EVENTS_CTE = (
    "events AS (SELECT partition, \"offset\", timestamp, value, "
    + ", ".join(
        f"CASE WHEN {json_object_sql(_TEXT)} THEN {json_field_sql(_TEXT, key)} END AS {name}"
        for key, name in schemas.EVENT_FIELDS.items()
    )
    + " FROM topic_messages)"
)
ENRICHED_CTE = (
    f"{EVENTS_CTE}, enriched AS (SELECT e.*, k.latitude AS Latitude, k.longitude AS Longitude, "
    "k.country IS NOT NULL AS matched FROM events e LEFT JOIN country_codes k ON e.Country_Code = k.country)"
)
STREAM_ENRICHMENT_SQL = (
    f"WITH {ENRICHED_CTE} SELECT partition, \"offset\", "
    + ", ".join(schemas.PAYLOAD_FIELDS) + " FROM enriched"
)
LIVE_MAP_MARKERS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT partition, "offset", Latitude AS latitude, Longitude AS longitude,
       CASE Flight_Status WHEN 'Delayed' THEN 'orange' WHEN 'Cancelled' THEN 'red'
            WHEN 'On Time' THEN 'green' ELSE 'blue' END AS color,
       '<b>' || {escape_html_sql('First_Name')} || ' ' || {escape_html_sql('Last_Name')}
         || '</b><br>Passenger ID: ' || {escape_html_sql('Passenger_ID')}
         || '<br>Flight Status: ' || {escape_html_sql('Flight_Status')} AS popup
FROM enriched WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL
"""
STREAM_COUNTRY_COUNTS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT Country_Code, count(*) AS messages, Latitude, Longitude FROM enriched GROUP BY Country_Code, Latitude, Longitude
"""
STREAM_UNMATCHED_CODES_SQL = f"""
WITH {ENRICHED_CTE}
SELECT Country_Code, count(*) AS messages FROM enriched
WHERE Country_Code IS NOT NULL AND NOT matched GROUP BY Country_Code
"""
APPROX_TOP_COUNTRIES_STREAM_SQL = f"""
WITH {EVENTS_CTE}, c AS (SELECT Country_Code, count(*) AS messages FROM events
                         WHERE Country_Code IS NOT NULL GROUP BY Country_Code)
SELECT Country_Code, CAST(messages AS DOUBLE) AS messages_est FROM c
WHERE messages >= 0.01 * (SELECT sum(messages) FROM c)
"""
_WINDOW_START = "to_timestamp(floor(epoch(timestamp) / 300) * 300)"
STREAM_WINDOWED_STATUS_COUNTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT {_WINDOW_START} AS window_start, {_WINDOW_START} + INTERVAL 5 MINUTE AS window_end,
       Flight_Status AS flight_status, count(*) AS n
FROM events GROUP BY ALL
"""
STREAM_MALFORMED_RATE_SQL = f"""
SELECT {_WINDOW_START} AS window_start, {_WINDOW_START} + INTERVAL 5 MINUTE AS window_end,
       count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL OR NOT coalesce({json_object_sql(_TEXT)}, false)) AS unusable,
       (count(*) FILTER (WHERE value IS NULL OR NOT coalesce({json_object_sql(_TEXT)}, false))) / count(*)
         AS unusable_share
FROM topic_messages GROUP BY ALL
"""
STREAM_DEDUP_MESSAGES_SQL = """
WITH r AS (
  SELECT partition, "offset", timestamp, value,
         row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS rn,
         count(*) OVER (PARTITION BY value) AS copies
  FROM topic_messages WHERE value IS NOT NULL)
SELECT partition, "offset", timestamp, value, copies FROM r WHERE rn = 1
"""
PASSENGER_CURRENT_STATUS_SQL = f"""
WITH {EVENTS_CTE}, r AS (
  SELECT *, row_number() OVER (PARTITION BY Passenger_ID ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM events WHERE Passenger_ID IS NOT NULL)
SELECT Passenger_ID, Flight_Status, Country_Code, timestamp, partition, "offset" FROM r WHERE rn = 1
"""
_REQUIRED = ", ".join(f"'{k}'" for k in schemas.EVENT_FIELDS)
# Every stored message is valid UTF-8, so the 'not_utf8' branch has no SQL twin.
MESSAGE_QUARANTINE_SQL = f"""
WITH t AS (SELECT partition, "offset", value,
                  CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN decode(value) END AS txt
           FROM topic_messages),
r AS (
  SELECT partition, "offset", value,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN octet_length(value) = 0 THEN 'empty'
              WHEN NOT {strict_json_sql('txt')} THEN 'invalid_json'
              WHEN NOT {json_object_sql('txt')} THEN 'not_object'
              WHEN NOT list_has_all(json_keys(txt), [{_REQUIRED}]) THEN 'missing_fields'
         END AS reason
  FROM t)
SELECT partition, "offset", reason, value FROM r WHERE reason IS NOT NULL
"""
_REC_FIELDS = ", ".join(schemas.RECORD_FIELDS)
_ALL_PRESENT = " AND ".join(f"{f} IS NOT NULL" for f in schemas.RECORD_FIELDS)
_CLEAN_SELECT = ", ".join(
    f"{DEPARTURE_DAY_SQL} AS departure_date" if f == "departure_date" else f for f in schemas.RECORD_FIELDS
)
_SILVER_SELECT = ", ".join(
    [f"c.{f}" for f in schemas.SILVER_COLUMNS if f not in ("latitude", "longitude", "name")]
    + ["k.latitude", "k.longitude", "k.name"]
)
STREAM_TO_SILVER_SQL = f"""
WITH {DECODED_CTE},
cleaned AS (SELECT {_CLEAN_SELECT} FROM (SELECT DISTINCT {_REC_FIELDS} FROM decoded WHERE {_ALL_PRESENT}))
SELECT {_SILVER_SELECT} FROM cleaned c JOIN country_codes k ON c.country_code = k.country
"""


def run_paced_replay(spark: SparkSession, data_dir: str, ticks: int = 3) -> DataFrame:
    """Replay bronze in seq order through the paced clock in ``ticks`` ticks; return (seq, tick, value)."""
    from tarmac.streaming.replay import paced_replay, read_replayed

    landed = bronze(spark, data_dir)
    n = landed.count()
    state = new_state_dir(spark, "replay")
    paced_replay(spark, landed, "seq", state, f"{state}/air_travel", rows_per_tick=max(1, -(-n // ticks)),
                 interval="0 seconds")
    return read_replayed(spark, f"{state}/air_travel", "seq bigint, tick bigint, value binary")
REALTIME_RUN_SQL = f"""
WITH {BRONZE_CTE}
SELECT b.passenger_id AS Passenger_ID, b.first_name AS First_Name, b.last_name AS Last_Name,
       b.country_code AS Country_Code, b.flight_status AS Flight_Status, c.latitude AS Latitude, c.longitude AS Longitude
FROM bronze b LEFT JOIN country_codes c ON c.country = b.country_code
"""
