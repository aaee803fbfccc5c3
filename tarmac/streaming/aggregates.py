"""Stateful stream aggregations: counters, windows, dedup, latest state.

Each returns a streaming DataFrame meant for update output mode: a micro-batch
emits only the groups it changed, and a ``ChangelogTable`` keeps the full
result. Aggregates are partial before the shuffle, so a hot group (one
country with a tenth of the events) costs one row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions.display import default_status
from tarmac.functions.jsontext import decode_message, is_json_object

WINDOW = "5 minutes"


def utc_day(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def usable(value: str = "value"):
    """True when a message value is a strict JSON object."""
    return F.coalesce(is_json_object(decode_message(value)), F.lit(False))


def country_counts(enriched: DataFrame) -> DataFrame:
    """Events per Country_Code (null a group of its own) with its coordinates."""
    return enriched.groupBy("Country_Code", "Latitude", "Longitude").agg(F.count(F.lit(1)).alias("messages"))


def unmatched_code_counts(enriched_with_match: DataFrame, matched: str = "matched") -> DataFrame:
    """Events per non-null Country_Code that matched no lookup row."""
    return (
        enriched_with_match.where(F.col("Country_Code").isNotNull() & ~F.col(matched))
        .groupBy("Country_Code")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def code_counts(events: DataFrame) -> DataFrame:
    """Exact events per non-null Country_Code; the final view keeps the heavy ones."""
    return events.where(F.col("Country_Code").isNotNull()).groupBy("Country_Code").agg(
        F.count(F.lit(1)).alias("messages")
    )


def daily_distinct_passengers(events_with_ts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Messages (exact) and an HLL++ estimate of distinct passengers per UTC day."""
    return events_with_ts.groupBy(utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("Passenger_ID", rsd).alias("passengers_est"),
    )


def _with_lateness(messages: DataFrame, lateness: str | None) -> DataFrame:
    return messages if lateness is None else messages.withWatermark("timestamp", lateness)


def windowed_status_counts(events_with_ts: DataFrame, window: str = WINDOW, lateness: str | None = None) -> DataFrame:
    """Messages per event-time window and exact Flight_Status.

    Every message counts, however late its batch; the state is one row per
    window and status. A service that runs for years can give a ``lateness``
    after which windows are closed and later messages dropped.
    """
    return (
        _with_lateness(events_with_ts, lateness)
        .groupBy(F.window("timestamp", window), "Flight_Status")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.col("Flight_Status").alias("flight_status"),
            "n",
        )
    )


def windowed_malformed(messages: DataFrame, window: str = WINDOW, lateness: str | None = None) -> DataFrame:
    """Messages and unusable messages per event-time window; ``lateness`` as for the status counts."""
    return (
        _with_lateness(messages, lateness)
        .groupBy(F.window("timestamp", window))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(~usable("value")).alias("unusable"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "messages", "unusable")
    )


def first_copies(messages: DataFrame) -> DataFrame:
    """Per distinct non-null value: its earliest message and the number of copies."""
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("__first")
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select("__first.partition", "__first.offset", "__first.timestamp", "value", "copies")
    )


def latest_status(events_with_ts: DataFrame) -> DataFrame:
    """Per passenger, the message with the greatest (timestamp, partition, offset)."""
    last = F.max(F.struct("timestamp", "partition", "offset", "Flight_Status", "Country_Code")).alias("__last")
    return (
        events_with_ts.where(F.col("Passenger_ID").isNotNull())
        .groupBy("Passenger_ID")
        .agg(last)
        .select("Passenger_ID", "__last.Flight_Status", "__last.Country_Code", "__last.timestamp",
                "__last.partition", "__last.offset")
    )


def feed_status_totals(payloads: DataFrame, domain: list[str] | None = None) -> DataFrame:
    """One row of per-status counts over delivered payloads (complete mode)."""
    domain = domain or schemas.STATUS_DOMAIN
    status = default_status("Flight_Status")
    return payloads.agg(*[F.count_if(status == v).alias(f"__s{i}") for i, v in enumerate(domain)])
