"""Reports on the requests around the feed: deliveries sent to it and answers given to its readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import stored
from tarmac.sources.tables import load

#: Ids of one reader's answers that are put in order together.
READ_BLOCK = 1_000_000


def delivery_log(attempts: DataFrame) -> DataFrame:
    """Per micro-batch: messages, those delivered, requests, retries, failures, and when it sent.

    A request succeeds with a status of 200 to 299; no answer is a failure.
    Requests are first summed per message, so no batch is held in one task.
    """
    succeeded = F.coalesce(F.col("status_code").between(200, 299), F.lit(False))
    messages = attempts.groupBy("batch_id", "partition", "offset").agg(
        F.count("*").alias("requests"),
        F.count_if(succeeded).alias("successes"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    return messages.groupBy("batch_id").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("successes") > 0).alias("posted"),
        F.sum("requests").alias("requests"),
        (F.sum("requests") - F.count("*")).alias("retries"),
        F.sum(F.col("requests") - F.col("successes")).alias("failed_requests"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
    )


def reader_positions(reads: DataFrame, block: int = READ_BLOCK) -> DataFrame:
    """Each reader's last received request, and how often it didn't resume where it had stopped.

    Answers are put in order within blocks of ids, and each block starts from
    the position that the blocks before it left, so a busy reader's answers are
    spread over many tasks.
    """
    blocked = reads.select("*", F.floor(F.col("read_id") / block).alias("block"))
    filled = F.when(F.col("upto_id").isNotNull(), F.col("read_id"))
    blocks = stored(
        blocked.groupBy("reader", "block").agg(
            F.max_by(F.struct("upto_id", "read_at"), filled).alias("last"), F.count("*").alias("reads")
        ),
        "reader-blocks",
    )
    before = Window.partitionBy("reader").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("reader", "block", F.last("last.upto_id", ignorenulls=True).over(before).alias("start"))
    earlier = Window.partitionBy("reader", "block").orderBy("read_id").rowsBetween(Window.unboundedPreceding, -1)
    position = F.coalesce(F.last("upto_id", ignorenulls=True).over(earlier), "start")
    wrong = (
        blocked.join(starts, ["reader", "block"])
        .select("reader", (~F.col("after_id").eqNullSafe(position)).alias("wrong"))
        .groupBy("reader")
        .agg(F.count_if("wrong").alias("wrong_positions"))
    )
    latest = blocks.groupBy("reader").agg(
        F.max_by("last", F.when(F.col("last").isNotNull(), F.col("block"))).alias("last"), F.sum("reads").alias("reads")
    )
    return latest.join(wrong, "reader").select(
        "reader",
        F.col("last.upto_id").alias("last_request_id"),
        F.col("last.read_at").alias("received_at"),
        "reads",
        "wrong_positions",
    )


def run_stream_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, retries and failures of each micro-batch of the HTTP delivery."""
    return delivery_log(load(spark, data_dir, "delivery_attempts"))


def run_feed_reader_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each feed reader stands, and whether it always resumed there."""
    return reader_positions(load(spark, data_dir, "feed_reads"))


# --- reference SQL (DuckDB, over the stored tables as views) -----------------

STREAM_DELIVERY_LOG_SQL = """
WITH told AS (SELECT *, coalesce(status_code BETWEEN 200 AND 299, false) AS ok FROM delivery_attempts)
SELECT batch_id, count(DISTINCT (partition, "offset")) AS messages,
       count(DISTINCT (partition, "offset")) FILTER (ok) AS posted, count(*) AS requests,
       count(*) - count(DISTINCT (partition, "offset")) AS retries, count(*) FILTER (NOT ok) AS failed_requests,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM told GROUP BY batch_id
"""
FEED_READER_POSITIONS_SQL = """
WITH placed AS (
  SELECT *, last_value(upto_id IGNORE NULLS) OVER (
    PARTITION BY reader ORDER BY read_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS position
  FROM feed_reads)
SELECT reader, arg_max(upto_id, read_id) FILTER (upto_id IS NOT NULL) AS last_request_id,
       arg_max(read_at, read_id) FILTER (upto_id IS NOT NULL) AS received_at, count(*) AS reads,
       count(*) FILTER (after_id IS DISTINCT FROM position) AS wrong_positions
FROM placed GROUP BY reader
"""
