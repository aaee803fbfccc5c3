"""Paced replay: publish a table in row order, a fixed number of rows per tick.

Rows are numbered densely in ``order_col`` order (range-partitioned running
counts, no one-task window) and staged once, partitioned by tick. A
``rate-micro-batch`` clock emits one tick per micro-batch; each batch reads only
its tick's partition and publishes it, so replay memory does not grow with the
table. Progress lives in the clock's checkpoint, so a restarted replay goes on
from the next tick instead of starting over.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.running import running_sums
from tarmac.session import list_dirs, read_text, write_text
from tarmac.sinks.topic import publish
from tarmac.streaming.runner import start


TICK_FOLDER = "replayed_tick="


def read_replayed(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Everything a replay published to ``target`` (``schema`` of the published rows)."""
    if not any(d.startswith(TICK_FOLDER) for d in list_dirs(spark, target)):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(target).drop(TICK_FOLDER.rstrip("=")).select(*spark.createDataFrame([], schema).columns)


def ticked(df: DataFrame, order_col: str, rows_per_tick: int) -> DataFrame:
    """Add ``tick``: 0 for the first ``rows_per_tick`` rows in order, 1 for the next, ..."""
    numbered = running_sums(df, order_col, {"__n": F.lit(1)})
    return numbered.withColumn("tick", F.floor((F.col("__n") - 1) / F.lit(rows_per_tick)).cast("long")).drop("__n")


def paced_replay(spark: SparkSession, df: DataFrame, order_col: str, state: str, target: str,
                 rows_per_tick: int = 1, interval: str = "1 second", keep: list[str] | None = None,
                 timeout: float | None = None) -> int:
    """Publish ``df`` to the file topic ``target``, one tick per trigger interval.

    Each tick lands in its own folder under ``target`` (read them back with
    ``read_replayed``).

    Returns the number of ticks published. ``keep`` lists columns to carry
    next to each message (the order column and ``tick`` are always kept).
    """
    staged = f"{state}/staged"
    plan = ticked(df, order_col, rows_per_tick)
    if read_text(spark, f"{state}/staged.done") is None:
        plan.write.mode("overwrite").partitionBy("tick").parquet(staged)
        write_text(spark, f"{state}/staged.done", "ok")
    table = spark.read.schema(plan.schema).parquet(staged)
    last = table.agg(F.max("tick")).first()[0]
    if last is None:
        return 0
    carry = [order_col, "tick"] + [c for c in (keep or []) if c not in (order_col, "tick")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        ticks = [r.value for r in batch.select("value").collect()]
        ticks = [t for t in ticks if t <= last]
        for tick in ticks:
            # One folder per tick, overwritten if the clock batch is replayed.
            publish(table.where(F.col("tick") == tick), f"{target}/{TICK_FOLDER}{tick}", kind="files",
                    keep=carry, replace=True)
        if ticks:
            write_text(spark, f"{state}/published", str(max(ticks)))

    clock = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )
    query = start(clock.writeStream.foreachBatch(handle), f"{state}/clock-checkpoint", once=False, interval=interval)
    deadline = None if timeout is None else time.monotonic() + timeout
    try:
        while True:
            done = read_text(spark, f"{state}/published")
            if done is not None and int(done) >= last:
                break
            if query.exception() is not None:
                raise RuntimeError(f"replay failed: {query.exception()}")
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError("replay did not finish in time")
            time.sleep(0.2)
    finally:
        query.stop()
    return int(last) + 1
