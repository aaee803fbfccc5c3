"""Session-scoped helpers: where durable scratch state goes, and file listing.

Streaming checkpoints, versioned tables and lineage cuts all live under the
cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``. The
library never invents a machine-local folder; callers that run without a
configured folder (tests, notebooks) set one on the session first.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    On a cluster it must be configured (``spark.checkpoint.dir``). Only a
    local-mode session, whose executors share the driver's disk, gets a fresh
    folder of its own when none is set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint folder: set spark.checkpoint.dir to a folder all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tarmac-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder once and read it back.

    Cuts the lineage, so a lost executor costs no recomputation of what came
    before, and lets several readers share one computation.
    """
    path = new_state_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def escape_glob(text: str) -> str:
    """A path or name that Spark reads literally, whatever pattern characters it holds."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", text)


def list_files(spark: SparkSession, directory: str) -> list[tuple[str, str]]:
    """(base name, full path) of the plain files directly inside a folder.

    Lists through Hadoop's FileSystem, so any store Spark can read works; does
    not descend into subfolders and reads no file contents.
    """
    fs, hpath = hadoop_fs(spark, directory)
    out = []
    for status in fs.listStatus(hpath):
        if status.isFile():
            p = status.getPath()
            out.append((p.getName(), p.toString()))
    return sorted(out)


def list_dirs(spark: SparkSession, directory: str) -> list[str]:
    """Base names of the subfolders of a folder; empty if it does not exist."""
    fs, hpath = hadoop_fs(spark, directory)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Whole content of a small control file, or None if absent."""
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically replace a small control file (write aside, then rename)."""
    fs, hpath = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # A rename that overwrites leaves either the old file or the new one, never neither.
    overwrite = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    options[0] = overwrite
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(tmp), fs.makeQualified(hpath), options)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, read without loading the rest."""
    fs, hpath = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return line or ""
    finally:
        stream.close()


def first_lines(spark: SparkSession, paths: list[str], workers: int = 16) -> list[str]:
    """First line of each file, read concurrently (a few bytes per file).

    Used to group landing files by header before scanning them; concurrent
    reads keep this quick for tens of thousands of files.
    """
    if len(paths) <= 1:
        return [first_line(spark, p) for p in paths]
    with ThreadPoolExecutor(max_workers=min(workers, len(paths))) as pool:
        return list(pool.map(lambda p: first_line(spark, p), paths))
