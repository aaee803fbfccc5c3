"""Events that the feed never received, ready to be delivered again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarmac import schemas
from tarmac.functions.jsontext import decode_message, is_strict_json, nan_as_null
from tarmac.operators.enrich import geo_join_left
from tarmac.plans.feed import ingest_requests
from tarmac.plans.silver import country_lookup
from tarmac.plans.topic import keyed_requests, topic_messages
from tarmac.sinks.http import deliver
from tarmac.streaming.events import event_fields, with_delivery_columns


def missing_events(messages: DataFrame, requests: DataFrame, dim: DataFrame) -> DataFrame:
    """Enriched events of the messages whose key no accepted request carries.

    The producer writes a missing value as a bare NaN, which is not JSON; here
    it is read as null, so that such messages are delivered too. Messages that
    still hold no JSON object are left out.
    """
    received = keyed_requests(requests.where(is_strict_json("body"))).selectExpr("__p AS partition", "__o AS offset")
    missing = messages.select("partition", "offset", "value").join(received, ["partition", "offset"], "left_anti")
    mended = missing.withColumn("value", nan_as_null(decode_message("value")).cast("binary"))
    events = event_fields(mended, valid="valid").where("valid")
    return geo_join_left(events, dim, "Country_Code").select("partition", "offset", *schemas.PAYLOAD_FIELDS)


def deliver_missing(events: DataFrame, transport_factory: Callable[[], object]) -> None:
    """POST each event as a JSON payload under its message's idempotency key."""
    deliver(with_delivery_columns(events), transport_factory)


def run_delivery_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event that the feed still lacks, including those that a bare NaN made unreadable."""
    return missing_events(topic_messages(spark, data_dir), ingest_requests(spark, data_dir), country_lookup(spark, data_dir))


# --- reference SQL (DuckDB, over the stored tables as views) -----------------

# DuckDB's JSON reader takes a bare NaN for a number, so only the other such words are refused.
_FIELDS_SQL = ", ".join(
    f"CASE WHEN json_type(t, '$.\"{key}\"') = 'VARCHAR' OR lower(json_extract_string(t, '$.\"{key}\"')) <> 'nan' "
    f"THEN json_extract_string(t, '$.\"{key}\"') END AS {name}"
    for key, name in schemas.EVENT_FIELDS.items()
)
DELIVERY_BACKFILL_SQL = rf"""
WITH received AS (SELECT idempotency_key FROM ingest_requests
                  WHERE idempotency_key IS NOT NULL AND json_valid(body)
                    AND NOT regexp_matches(body, '[:\[,]\s*-?(NaN|Infinity)\s*[,}}\]]')),
missing AS (SELECT partition, "offset", decode(value) AS t FROM topic_messages
            WHERE 'air_travel-' || partition || '-' || "offset" NOT IN (FROM received)),
events AS (SELECT partition, "offset", {_FIELDS_SQL} FROM missing
           WHERE CASE WHEN json_valid(t) THEN json_type(t) END = 'OBJECT'
             AND NOT regexp_matches(t, '[:\[,]\s*(-?Infinity|-NaN)\s*[,}}\]]'))
SELECT partition, "offset", {", ".join(f"e.{f}" for f in schemas.PAYLOAD_TEXT_FIELDS)},
       k.latitude AS Latitude, k.longitude AS Longitude
FROM events e LEFT JOIN country_codes k ON e.Country_Code = k.country
"""
