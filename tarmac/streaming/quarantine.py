"""Splitting a message stream into usable records and a quarantine side table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions.jsontext import decode_message, is_strict_json, object_entries
from tarmac.session import path_exists

REQUIRED_KEYS: list[str] = list(schemas.EVENT_FIELDS)


def quarantine_reason(value: str = "value", required: list[str] | None = None):
    """The first reason a message cannot yield a flight record, or null if it can."""
    required = F.array(*[F.lit(k) for k in required or REQUIRED_KEYS])
    v = F.col(value)
    text = decode_message(value)

    def of_entries(entries):
        return (
            F.when(entries.isNotNull(), F.when(F.size(F.array_except(required, entries["keys"])) > 0, F.lit("missing_fields")))
            .when(is_strict_json(text), F.lit("not_object"))
            .otherwise(F.lit("invalid_json"))
        )

    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.length(v) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(v), F.lit("not_utf8"))
        .otherwise(F.get(F.transform(F.array(object_entries(text)), of_entries), 0))
    )


def split_handler(quarantine_root: str, clean_root: str):
    """A ``foreachBatch`` handler writing quarantined and clean messages per batch.

    Each batch is tagged once into a staging folder, then lands in its own
    ``batch=<id>`` folder of both tables, written with overwrite, so a replayed
    batch replaces its earlier attempt.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch={batch_id:012d}"
        if path_exists(spark, f"{clean_root}/{part}/_SUCCESS"):
            return
        staged_path = f"{quarantine_root}/_staging/{part}"
        batch.select("*", quarantine_reason("value").alias("reason")).write.mode("overwrite").parquet(staged_path)
        tagged = spark.read.parquet(staged_path)
        tagged.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value") \
            .write.mode("overwrite").parquet(f"{quarantine_root}/{part}")
        tagged.where(F.col("reason").isNull()).drop("reason") \
            .write.mode("overwrite").parquet(f"{clean_root}/{part}")

    return handle
