"""Batch against stream: status counts of silver beside those of the enriched stream.

The two paths differ by design: the stream is neither deduplicated nor
cleaned, and it keeps unmatched codes (left join), so its counts run higher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.counts import status_counts
from tarmac.plans.silver import SILVER_CTE, run_silver_flights
from tarmac.plans.streams import EVENTS_CTE, static_lookup, to_status_counts, topic_stream
from tarmac.session import new_state_dir
from tarmac.streaming.events import enrich_events


def batch_stream_compare(silver: DataFrame, streamed: DataFrame) -> DataFrame:
    """Silver's status counts beside those (status, n) that a stream has kept."""
    b = status_counts(silver, "flight_status").withColumnRenamed("n", "batch_n")
    s = streamed.withColumnRenamed("n", "stream_n")
    return b.join(s, "status").select(
        "status", "batch_n", "stream_n", (F.col("stream_n") - F.col("batch_n")).alias("diff"))


def run_batch_stream_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-status counts of silver beside those of the enriched stream, with their difference."""
    events = enrich_events(topic_stream(spark, data_dir), static_lookup(spark, data_dir))
    return batch_stream_compare(run_silver_flights(spark, data_dir), to_status_counts(events, new_state_dir(spark, "event-status")))


# --- reference SQL (DuckDB, over the stored tables as views) -----------------

BATCH_STREAM_COMPARE_SQL = f"""
WITH {SILVER_CTE}, {EVENTS_CTE},
b AS (SELECT flight_status AS status, count(*) AS batch_n FROM silver GROUP BY 1),
s AS (SELECT Flight_Status AS status, count(*) AS stream_n FROM events GROUP BY 1),
d(status) AS (VALUES ('On Time'), ('Cancelled'), ('Delayed'))
SELECT d.status, coalesce(batch_n, 0) AS batch_n, coalesce(stream_n, 0) AS stream_n,
       coalesce(stream_n, 0) - coalesce(batch_n, 0) AS diff
FROM d LEFT JOIN b ON b.status = d.status LEFT JOIN s ON s.status = d.status
"""
