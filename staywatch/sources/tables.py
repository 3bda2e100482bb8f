"""Stored tables of the stay domain and where jobs keep their own output.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``message_log``, ``activity_lines``, ``stay_records``, ``offset_commits``,
``topic_catalog`` and ``traffic_plans``. Jobs that write (sinks, checkpoints,
state) use a work folder: the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_LOG = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

ACTIVITY_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

STAY_RECORDS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("stay_time", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

OFFSET_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("member_id", T.StringType()),
    ]
)

SCHEMAS = {
    "message_log": MESSAGE_LOG,
    "activity_lines": ACTIVITY_LINES,
    "stay_records": STAY_RECORDS,
    "offset_commits": OFFSET_COMMITS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """Stream location of a stored table.

    The file source lists folders; a glob that matches exactly the table's
    own name lets it read a table stored as one file as well as a folder.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a stored table as a stream: every file is one arrival of new rows."""
    schema = SCHEMAS.get(name) or spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(data_dir, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's job output, checkpoints and state.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder set on
    the SparkContext). Only a local-mode session without one gets a fresh
    private folder, which becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="staywatch-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside :func:`work_dir`."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its filesystem (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = [
    "MESSAGE_LOG",
    "ACTIVITY_LINES",
    "STAY_RECORDS",
    "OFFSET_COMMITS",
    "read_table",
    "stream_table",
    "stream_path",
    "table_path",
    "work_dir",
    "run_dir",
    "exists",
]
