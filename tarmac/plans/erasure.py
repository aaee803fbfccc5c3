"""Erasing passengers from every table that holds their data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.enrich import bounded_broadcast
from tarmac.plans.bronze import flight_lines
from tarmac.plans.feed import ingest_requests
from tarmac.plans.silver import SILVER_CTE, run_silver_flights
from tarmac.plans.topic import topic_messages
from tarmac.session import new_state_dir, path_exists, stored


def quoted_texts(text: Column) -> Column:
    """Everything in ``text`` that stands directly between two double quotes, each once."""
    pieces = F.split(text, '"')
    return F.array_distinct(F.slice(pieces, 2, F.greatest(F.size(pieces) - 2, F.lit(0))))


def _erase(table: DataFrame, key: Column, names: Column, passengers: DataFrame, path: str) -> DataFrame:
    """Write the rows of ``table`` that name none of ``passengers``; return how many name each.

    Rows with the same ``key`` have the same ``names`` and are erased together. The counts are written first, so that
    the rows that remain are the last sign of a finished table.
    """
    spark, counted = table.sparkSession, "passenger_id string, key string, n long"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        listed = bounded_broadcast(passengers.select(F.col("passenger_id").alias("listed_id")))
        # The key is made after the join, for the rows found, not for every name in the table.
        found = table.select("*", F.explode(names).alias("named_id")).join(listed, F.col("named_id") == F.col("listed_id"))
        named = found.select(F.col("listed_id").alias("passenger_id"), key.alias("key"))
        named.groupBy("passenger_id", "key").agg(F.count("*").alias("n")).write.mode("overwrite").parquet(f"{path}-erased")
        named = spark.read.schema(counted).parquet(f"{path}-erased")
        erased = bounded_broadcast(named.select(F.col("key").alias("erased_key")).distinct())
        table.join(erased, key == F.col("erased_key"), "left_anti").write.mode("overwrite").parquet(path)
    named = spark.read.schema(counted).parquet(f"{path}-erased")
    return named.groupBy("passenger_id").agg(F.sum("n").alias("n"))


def erase_passengers(passengers: DataFrame, lines: DataFrame, silver: DataFrame, messages: DataFrame,
                     requests: DataFrame, root: str) -> DataFrame:
    """Write the four tables to ``root`` without the passengers' rows; return how many rows each lost.

    ``passengers`` has a column passenger_id. Lines and silver rows are erased
    if they have such an id, messages and requests if their text, whether JSON
    or not, holds one directly between double quotes. Called again after a
    stop, it goes on with the tables that aren't finished.
    """
    ids = stored(passengers.where("passenger_id IS NOT NULL").select("passenger_id").distinct(), "passengers-to-erase")
    by_id = lambda table, path: _erase(table, F.col("passenger_id"), F.array("passenger_id"), ids, path)
    by_text = lambda table, text, path: _erase(table, F.sha2(text, 256), quoted_texts(text), ids, path)
    lost = {
        "lines": by_id(lines, f"{root}/lines"),
        "silver_rows": by_id(silver, f"{root}/silver"),
        "messages": by_text(messages, F.col("value").cast("string"), f"{root}/messages"),
        "requests": by_text(requests, F.col("body"), f"{root}/requests"),
    }
    out = ids
    for name, counts in lost.items():
        out = out.join(counts.withColumnRenamed("n", name), "passenger_id", "left")
    return out.fillna(0)


def run_passenger_erasure(spark: SparkSession, data_dir: str, ids: str = "^[A-Za-z]*z$") -> DataFrame:
    """Erase the passengers whose id matches a pattern from lines, silver, topic and feed."""
    lines = flight_lines(spark, data_dir)
    return erase_passengers(
        lines.where(F.col("passenger_id").rlike(ids)), lines, stored(run_silver_flights(spark, data_dir), "silver"),
        topic_messages(spark, data_dir), ingest_requests(spark, data_dir), new_state_dir(spark, "erasure"))


# --- reference SQL (DuckDB, over the stored tables as views) -----------------

PASSENGER_ERASURE_SQL = f"""
WITH {SILVER_CTE},
ids AS (SELECT DISTINCT passenger_id FROM flight_records WHERE regexp_full_match(passenger_id, '[A-Za-z]*z')),
messages AS (SELECT i.passenger_id, count(*) AS n FROM ids i JOIN topic_messages m
             ON contains(decode(m.value), '"' || i.passenger_id || '"') GROUP BY 1),
requests AS (SELECT i.passenger_id, count(*) AS n FROM ids i JOIN ingest_requests r
             ON contains(r.body, '"' || i.passenger_id || '"') GROUP BY 1)
SELECT i.passenger_id, (SELECT count(*) FROM flight_records f WHERE f.passenger_id = i.passenger_id) AS lines,
       (SELECT count(*) FROM silver s WHERE s.passenger_id = i.passenger_id) AS silver_rows,
       coalesce(m.n, 0) AS messages, coalesce(r.n, 0) AS requests
FROM ids i LEFT JOIN messages m USING (passenger_id) LEFT JOIN requests r USING (passenger_id)
"""
