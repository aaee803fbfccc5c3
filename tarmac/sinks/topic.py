"""Publishing records to a topic: one unkeyed JSON message per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions.jsontext import record_to_json


def as_messages(df: DataFrame, topic: str = schemas.TOPIC, keep: list[str] | None = None) -> DataFrame:
    """Rows as topic messages: null key, UTF-8 JSON value keyed by CSV header."""
    keep = keep or []
    return df.select(
        *keep,
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        record_to_json().cast("binary").alias("value"),
    )


def kafka_write_options(bootstrap_servers: str | None, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of Spark's Kafka writer; the topic comes from each row's ``topic`` column."""
    if not bootstrap_servers:
        raise ValueError("publishing to Kafka needs bootstrap_servers")
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": "all"}
    opts.update(extra or {})
    return opts


def publish(df: DataFrame, target: str, topic: str = schemas.TOPIC, kind: str = "files",
            bootstrap_servers: str | None = None, keep: list[str] | None = None, replace: bool = False) -> None:
    """Append ``df``'s records to a topic, without a message key.

    Kafka: Spark's Kafka writer, which flushes its producers before each task
    ends. Files: a Parquet folder of topic rows, committed with the write job;
    ``replace`` overwrites the folder instead of appending, which makes a
    retried publish of the same rows idempotent. Publishing runs on the
    executors; nothing passes the driver.
    """
    msgs = as_messages(df, topic, keep).withColumn("timestamp", F.current_timestamp())
    if kind == "kafka":
        msgs.select("topic", "key", "value").write.format("kafka").options(**kafka_write_options(bootstrap_servers)).save()
    elif kind == "files":
        msgs.write.mode("overwrite" if replace else "append").parquet(target)
    else:
        raise ValueError(f"unknown topic kind {kind!r}")
