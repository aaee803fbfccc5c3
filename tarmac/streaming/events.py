"""Per-message stream transformations: enrichment, envelopes, markers, delivery.

All are stateless, so each micro-batch is planned like a batch query and the
static lookup is broadcast to the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions.jsontext import decode_message, message_envelope, payload_json, with_json_fields
from tarmac.operators.enrich import geo_join_left
from tarmac.plans.feed import map_markers
from tarmac.sinks.http import deliver, deliver_logged


def event_fields(messages: DataFrame, keep: list[str] | None = None, valid: str | None = None) -> DataFrame:
    """Decode each message and extract the five event fields (all null if unusable)."""
    keep = keep if keep is not None else ["partition", "offset"]
    text = messages.select(*keep, decode_message("value").alias("__text"))
    out = with_json_fields(text, "__text", schemas.EVENT_FIELDS, valid=valid)
    return out.drop("__text")


def enrich_events(messages: DataFrame, dim: DataFrame, keep: list[str] | None = None,
                  matched: str | None = None) -> DataFrame:
    """Five event fields plus Latitude and Longitude by exact left join on Country_Code."""
    keep = keep if keep is not None else ["partition", "offset"]
    fields = event_fields(messages, keep)
    joined = geo_join_left(fields, dim, "Country_Code", matched=matched)
    extra = [matched] if matched else []
    return joined.select(*keep, *schemas.PAYLOAD_FIELDS, *extra)


def passthrough_envelopes(messages: DataFrame) -> DataFrame:
    """Each message unparsed, wrapped as {"message": <text>}."""
    return messages.select("partition", "offset", message_envelope(decode_message("value")).alias("message"))


def live_markers(enriched: DataFrame) -> DataFrame:
    """Map markers of enriched events that have coordinates."""
    return map_markers(enriched, ["partition", "offset"])


def with_idempotency_key(df: DataFrame, topic: str = schemas.TOPIC) -> DataFrame:
    """Add the idempotency key '{topic}-{partition}-{offset}' of each message."""
    key = F.concat(F.lit(topic + "-"), F.col("partition").cast("string"), F.lit("-"), F.col("offset").cast("string"))
    return df.withColumn("idempotency_key", key)


def with_delivery_columns(enriched: DataFrame, topic: str = schemas.TOPIC) -> DataFrame:
    """Add the JSON payload and the idempotency key of each enriched event."""
    return with_idempotency_key(enriched.select("*", payload_json().alias("payload")), topic)


def http_delivery(transport_factory, body_col: str = "payload", retries: int = 3, backoff: float = 0.5,
                  log: str | None = None):
    """A ``foreachBatch`` handler posting each row from the executors; ``log`` names a table for its requests."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log:
            deliver_logged(batch, transport_factory, log, batch_id, body_col=body_col, retries=retries, backoff=backoff)
        else:
            deliver(batch, transport_factory, body_col=body_col, key_col="idempotency_key",
                    retries=retries, backoff=backoff)

    return handle
