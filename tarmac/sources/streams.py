"""Stream sources: the topic (Kafka or an offline file topic) and the ingest log.

Both backends give the columns of Spark's Kafka source, so every job is
written once. The file backend reads Parquet files of topic rows: a folder,
or a single file (read as its folder filtered to that name).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac import schemas
from tarmac.session import escape_glob, hadoop_fs


@dataclass
class TopicSource:
    """Where a topic is read from.

    ``kind`` is 'kafka' (``bootstrap_servers`` and ``topic`` required) or
    'files' (``path`` to a Parquet file or folder of topic rows).
    ``max_per_trigger`` bounds a micro-batch (files or Kafka offsets).
    ``min_partitions`` splits Kafka offset ranges into at least that many tasks
    (default: the session's parallelism), so a topic with few partitions is
    still decoded by every core rather than one task per topic partition. For
    a file topic it is opt-in and hash-spreads rows over that many tasks.
    """

    kind: str = "files"
    path: str | None = None
    bootstrap_servers: str | None = None
    topic: str = schemas.TOPIC
    starting_offsets: str = "earliest"
    max_per_trigger: int | None = None
    min_partitions: int | None = None
    options: dict[str, str] = field(default_factory=dict)


def _file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None) -> DataFrame:
    """Stream a folder of Parquet files, or one file; a path that doesn't exist is an error."""
    reader = spark.readStream.schema(schema)
    fs, hpath = hadoop_fs(spark, path)
    if "*" not in path and fs.getFileStatus(hpath).isFile():
        # File streams read folders: take the file's own, filtered to its name.
        reader = reader.option("pathGlobFilter", escape_glob(hpath.getName()))
        path = hpath.getParent().toString()
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(path)


def kafka_options(source: TopicSource) -> dict[str, str]:
    """Options of Spark's Kafka source for ``source``: one topic, from its starting offsets.

    Data loss (offsets expired before they were read) fails the query instead
    of being skipped; ``max_per_trigger`` caps offsets per micro-batch.
    """
    if not source.bootstrap_servers:
        raise ValueError("a Kafka topic source needs bootstrap_servers")
    opts = {
        "kafka.bootstrap.servers": source.bootstrap_servers,
        "subscribe": source.topic,
        "startingOffsets": source.starting_offsets,
        "failOnDataLoss": "true",
    }
    if source.max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(source.max_per_trigger))
    if source.min_partitions:
        opts["minPartitions"] = str(int(source.min_partitions))
    opts.update(source.options)
    return opts


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """An unbounded DataFrame of topic messages, from the earliest offset by default."""
    if source.kind == "kafka":
        if source.min_partitions is None:
            source = replace(source, min_partitions=spark.sparkContext.defaultParallelism)
        return spark.readStream.format("kafka").options(**kafka_options(source)).load()
    if source.kind == "files":
        stream = _file_stream(spark, source.path, schemas.TOPIC_SCHEMA, source.max_per_trigger)
        if source.min_partitions:
            # Opt-in for topics stored as few large files: a shuffle per micro-batch
            # spreads decoding over the given number of tasks.
            stream = stream.repartition(int(source.min_partitions), "partition", "offset")
        return stream
    raise ValueError(f"unknown topic source kind {source.kind!r}")


def read_ingest_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """An unbounded DataFrame of ingest requests from Parquet files."""
    return _file_stream(spark, path, schemas.INGEST_SCHEMA, max_files)


def read_answer_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """An unbounded DataFrame of the serving feed's answers to its readers, from Parquet files."""
    return _file_stream(spark, path, schemas.READS_SCHEMA, max_files)
