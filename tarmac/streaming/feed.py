"""The serving feed: a durable, append-only table of accepted deliveries.

A writer stream keeps, per idempotency key, the lowest-id accepted request
and the processing time of the micro-batch that first and last saw the key
(streaming aggregation state, one row per key). A key whose first and last
sighting are the current micro-batch is new: its first request is appended.
Retries in later batches touch the key again but are not new, so each batch
costs its own size, not the feed's. Requests without a key are all kept.

Each micro-batch's new rows appear as one folder, written aside and then
renamed, so a replayed batch is detected and skipped. Readers are ordinary
file streams over those folders, each with its own checkpoint: each sees every
row once, resumes where it stopped, and removes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.jsontext import is_strict_json
from tarmac.session import hadoop_fs, list_dirs, path_exists

FEED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("idempotency_key", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
PREFIX = "batch="


def _committed(spark: SparkSession, root: str) -> list[str]:
    return [f"{root}/{d}" for d in list_dirs(spark, root) if d.startswith(PREFIX)]


def delivery_candidates(requests: DataFrame) -> DataFrame:
    """Streaming aggregate over accepted requests, for ``outputMode("update")``.

    Per delivery key: the lowest-id request, and the micro-batch times of the
    key's first and last sighting. A request without a key is its own key.
    """
    key = F.coalesce(F.col("idempotency_key"), F.concat(F.lit("\u0000request-"), F.col("request_id").cast("string")))
    # The micro-batch's processing time, the same for every row of a batch and
    # kept in the offset log, so a replayed batch sees the same value.
    accepted = requests.where(is_strict_json("body")).select(
        "*", key.alias("__delivery"), F.current_timestamp().alias("__tick"))
    return accepted.groupBy("__delivery").agg(
        F.min(F.struct(*FEED_SCHEMA.fieldNames())).alias("__first"),
        F.min("__tick").alias("__first_seen"),
        F.max("__tick").alias("__last_seen"),
    )


def feed_writer(feed_root: str):
    """A ``foreachBatch`` handler appending the new deliveries of each batch to the feed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{feed_root}/{PREFIX}{batch_id:012d}"
        if path_exists(spark, target):
            return
        fresh = batch.where(F.col("__first_seen") == F.col("__last_seen")).select("__first.*")
        aside = f"{feed_root}/_incoming-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        fresh.write.parquet(aside)
        fs, src = hadoop_fs(spark, aside)
        _, dst = hadoop_fs(spark, target)
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not publish feed batch {batch_id}")

    return handle


def start_feed_writer(requests: DataFrame, feed_root: str):
    """The writer's stream writer: update-mode candidates into ``feed_writer``."""
    return delivery_candidates(requests).writeStream.outputMode("update").foreachBatch(feed_writer(feed_root))


ACCEPTED_STATUS = 202
REFUSED_STATUS = 400


def ingest_responses(requests: DataFrame) -> DataFrame:
    """The status answered to each request: 202 when its body is strict JSON, else 400.

    Stateless, so it runs on a stream as well as on a batch of requests.
    """
    accepted = is_strict_json("body")
    return requests.select(
        "request_id",
        F.when(accepted, F.lit(ACCEPTED_STATUS)).otherwise(F.lit(REFUSED_STATUS)).alias("status"),
        F.when(accepted, F.lit(None).cast("string")).otherwise(F.lit("body is not JSON")).alias("error"),
    )


def read_feed_stream(spark: SparkSession, feed_root: str, max_files: int | None = None) -> DataFrame:
    """A reader's stream over the feed; order rows by request_id within a batch."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(f"{feed_root}/{PREFIX}*")


def read_feed(spark: SparkSession, feed_root: str) -> DataFrame:
    """The whole feed as a batch, in feed order."""
    parts = _committed(spark, feed_root)
    if not parts:
        return spark.createDataFrame([], FEED_SCHEMA)
    return spark.read.schema(FEED_SCHEMA).parquet(*parts).orderBy("request_id")
