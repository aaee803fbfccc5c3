"""The whole real-time side at once: bronze is published to the topic while a stream enriches and delivers it.

Both sides are streaming queries with their own checkpoints in one state
folder. Stopped and started again with that folder, each goes on where it was:
no row is published twice, and a message is stored once, whatever was under
way at the stop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import schemas
from tarmac.operators.running import running_sums
from tarmac.session import hadoop_fs, list_dirs, read_text, write_text
from tarmac.sinks.topic import as_messages, kafka_write_options
from tarmac.sources.streams import TopicSource
from tarmac.streaming.runner import append_files, start
from tarmac.streaming.service import start_enrichment_service


def _staged(spark: SparkSession, bronze: DataFrame, state: str, rows_per_tick: int) -> DataFrame:
    """Bronze as a stream of files in landing order; it is numbered and written out at the first start."""
    rows = running_sums(bronze, "seq", {"offset": F.lit(1)}).select(
        F.lit(0).alias("partition"), F.col("offset").cast("long").alias("offset"), *schemas.RECORD_FIELDS
    )
    if read_text(spark, f"{state}/staged.done") is None:
        ordered = rows.repartitionByRange("offset").sortWithinPartitions("offset")
        ordered.write.mode("overwrite").option("maxRecordsPerFile", rows_per_tick).parquet(f"{state}/staged")
        write_text(spark, f"{state}/staged.done", "ok")
    return spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(f"{state}/staged")


@dataclass
class Realtime:
    """The running publisher and delivery."""

    publisher: StreamingQuery
    delivery: StreamingQuery

    def stop(self) -> None:
        """Stop both sides."""
        self.publisher.stop()
        self.delivery.stop()

    def wait(self, until_done: bool = False) -> None:
        """Wait until both sides are stopped; if one fails, stop the other and raise its error.

        With ``until_done``, stop once all of bronze is published and delivered.
        """
        try:
            while self.publisher.isActive and self.delivery.isActive:
                self.publisher.awaitTermination(1)
                if until_done and self.publisher.isActive and self.delivery.isActive:
                    self.publisher.processAllAvailable()
                    self.delivery.processAllAvailable()
                    break
            for side in (self.publisher, self.delivery):
                if side.exception() is not None:
                    raise RuntimeError(f"the real-time run failed: {side.exception()}")
        finally:
            self.stop()


def start_realtime(spark: SparkSession, bronze: DataFrame, lookup: DataFrame, state: str, transport_factory=None,
                   rows_per_tick: int = 10_000, interval: str = "1 second", bootstrap_servers: str | None = None,
                   log: str | None = None) -> Realtime:
    """Start publishing ``bronze`` and delivering its enriched events.

    Every ``interval`` at most ``rows_per_tick`` rows are published, to Kafka if
    ``bootstrap_servers`` are given and else to a file topic in ``state``. Each
    event is stored (``read_delivered``) and then posted through
    ``transport_factory``, if given; ``log`` names a table for its requests.
    """
    messages = as_messages(_staged(spark, bronze, state, rows_per_tick), keep=["partition", "offset"])
    if bootstrap_servers:
        topic = TopicSource(kind="kafka", bootstrap_servers=bootstrap_servers)
        writer = messages.select("topic", "key", "value").writeStream.format("kafka").options(**kafka_write_options(bootstrap_servers))
    else:
        topic = TopicSource(kind="files", path=f"{state}/topic")
        fs, folder = hadoop_fs(spark, topic.path)
        fs.mkdirs(folder)
        stamped = messages.select("*", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
        writer = append_files(stamped, topic.path)
    delivery = start_enrichment_service(spark, topic, lookup, f"{state}/delivery-checkpoint", transport_factory,
                                        table=f"{state}/delivered", interval=interval, log=log)
    return Realtime(start(writer, f"{state}/publisher-checkpoint", once=False, interval=interval), delivery)


def read_delivered(spark: SparkSession, state: str) -> DataFrame:
    """Every event delivered so far, as its seven payload fields."""
    parts = [f"{state}/delivered/{d}" for d in list_dirs(spark, f"{state}/delivered") if d.startswith("batch=")]
    if not parts:
        return spark.createDataFrame([], schemas.PAYLOAD_SCHEMA)
    return spark.read.parquet(*parts).select(*schemas.PAYLOAD_FIELDS)
