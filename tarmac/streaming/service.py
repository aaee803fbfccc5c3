"""Long-running stream services: the continuously deployed form of the jobs.

Each function starts a query on a processing-time trigger and returns it
running; the caller waits on it (``awaitTermination``) or stops it. Deliveries
go to an HTTP endpoint from the executors, to a table, or both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.sinks.http import deliver, deliver_logged
from tarmac.sources.streams import TopicSource, read_topic_stream
from tarmac.streaming.events import enrich_events, passthrough_envelopes, with_delivery_columns, with_idempotency_key


def _deliver_and_store(transport_factory, table: str | None, body_col: str, retries: int, backoff: float,
                       log: str | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if table:
            # One folder per batch, replaced if the batch is replayed; delivery
            # then reads the stored rows, so the batch is computed once.
            folder = f"{table}/batch={batch_id}"
            batch.write.mode("overwrite").parquet(folder)
            batch = batch.sparkSession.read.parquet(folder)
        if transport_factory is not None and log:
            deliver_logged(batch, transport_factory, log, batch_id, body_col=body_col, retries=retries, backoff=backoff)
        elif transport_factory is not None:
            deliver(batch, transport_factory, body_col=body_col, key_col="idempotency_key",
                    retries=retries, backoff=backoff)

    return handle


def start_enrichment_service(spark: SparkSession, source: TopicSource, lookup: DataFrame, checkpoint: str,
                             transport_factory=None, table: str | None = None, interval: str = "5 seconds",
                             retries: int = 3, backoff: float = 0.5, log: str | None = None) -> StreamingQuery:
    """Enrich every topic message and deliver it as a JSON payload, continuously.

    ``lookup`` is read once and cached; each micro-batch is stored under
    ``table`` (if given) before it is posted through ``transport_factory`` (if
    given), so a failed delivery replays the batch from the checkpoint. ``log``
    names a table that gets a row for every request.
    """
    events = with_delivery_columns(enrich_events(read_topic_stream(spark, source), lookup.cache()))
    handler = _deliver_and_store(transport_factory, table, "payload", retries, backoff, log)
    return (
        events.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def start_passthrough_service(spark: SparkSession, source: TopicSource, checkpoint: str, transport_factory=None,
                              table: str | None = None, interval: str = "5 seconds", retries: int = 3,
                              backoff: float = 0.5, log: str | None = None) -> StreamingQuery:
    """Forward every topic message unparsed, wrapped as {"message": text}, continuously."""
    envelopes = with_idempotency_key(passthrough_envelopes(read_topic_stream(spark, source)))
    handler = _deliver_and_store(transport_factory, table, "message", retries, backoff, log)
    return (
        envelopes.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
