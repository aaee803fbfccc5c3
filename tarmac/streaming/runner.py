"""Starting stream queries and running them until the available input is done."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, once: bool = True,
          interval: str | None = None) -> StreamingQuery:
    """Start a query with a durable checkpoint.

    ``once`` processes everything available now (in as many micro-batches as
    the source's rate limits give) and stops; otherwise it runs continuously
    with ``interval`` as its trigger.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if once:
        w = w.trigger(availableNow=True)
    elif interval:
        w = w.trigger(processingTime=interval)
    return w.start()


def await_done(query: StreamingQuery, timeout: float | None = None) -> StreamingQuery:
    """Wait for a query to finish, however long it takes unless ``timeout`` seconds are given; raise its error."""
    finished = query.awaitTermination(timeout)
    if timeout is not None and not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish within {timeout}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")
    return query


def run_available(writer: DataStreamWriter, checkpoint: str, timeout: float | None = None) -> StreamingQuery:
    """Process all available input through ``writer`` and return the stopped query."""
    return await_done(start(writer, checkpoint, once=True), timeout)


def append_files(stream: DataFrame, path: str) -> DataStreamWriter:
    """An exactly-once Parquet file sink (its log makes replays invisible to readers)."""
    return stream.writeStream.format("parquet").option("path", path).outputMode("append")


def microbatch_dispatch(stream: DataFrame, handler, checkpoint: str, once: bool = True,
                        interval: str | None = None, timeout: float | None = None) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` on every micro-batch of ``stream``.

    With ``once`` it processes what is available and waits for the end;
    otherwise it returns the running query.
    """
    query = start(stream.writeStream.foreachBatch(handler), checkpoint, once=once, interval=interval)
    return await_done(query, timeout) if once else query
