"""Token counts of documents in flat token files that have no index."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywatch.llm.corpus import saved


def _read(path: str, start: int, size: int) -> bytes:
    """Up to ``size`` bytes of a file from byte ``start`` on."""
    local = path.removeprefix("file:")
    files, name = (LocalFileSystem(), re.sub("^/+", "/", local)) if local != path or "://" not in path else FileSystem.from_uri(path)
    with files.open_input_file(name) as file:
        return file.read_at(size, start)


def count_tokens(spark: SparkSession, path: str, separator: int, width: int = 2, block_ids: int = 1 << 20) -> DataFrame:
    """``document`` and ``n_tokens`` for every document in the files at ``path``.

    The files hold little-endian unsigned ids of ``width`` bytes (2 or 4), each document
    followed by ``separator``. Taken in the order of their paths they are one stream; a
    document may span blocks and files. Documents are numbered from 0 in that order, separators
    aren't counted, and ids after the last separator are a document of their own.

    Each block is searched alone. It reports its separators, the ids before the first and after the
    last, and the lengths between; running sums of the separators then number the
    documents, and the parts of a document that was cut are added up. Tasks share the blocks and read only their
    bytes, so a file may have any size. ``path`` must lie where all machines and the Arrow library can open it:
    a shared folder, HDFS or an object store.
    """
    size = block_ids * width
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / size))).alias("block"))
    tasks = max(spark.sparkContext.defaultParallelism, blocks.count() // 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids = np.frombuffer(_read(batch.column("path")[k].as_py(), batch.column("block")[k].as_py() * size, size), f"<u{width}")
                at = np.flatnonzero(ids == separator)
                head, tail = (at[0], len(ids) - 1 - at[-1]) if len(at) else (len(ids), 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("path").slice(k, 1), batch.column("block").slice(k, 1), pa.array([len(at)], pa.int64()), pa.array([head], pa.int64()),
                     pa.array([tail], pa.int64()), pa.array([np.diff(at) - 1], pa.list_(pa.int64()))],
                    ["path", "block", "separators", "head", "tail", "between"])

    found = saved(blocks.repartition(tasks).mapInArrow(
        run, "path string, block bigint, separators bigint, head bigint, tail bigint, between array<bigint>"), "separators")
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    # one row for each file
    starts = found.groupBy("path").agg(F.sum("separators").alias("n")).select(
        "path", F.coalesce(F.sum("n").over(earlier("path")), F.lit(0)).alias("start"))
    placed = found.withColumn("inner", F.coalesce(F.sum("separators").over(earlier("path", "block")), F.lit(0))).join(starts, "path").withColumn(
        "first", F.col("start") + F.col("inner"))
    whole = placed.select("first", F.posexplode("between")).select((F.col("first") + F.col("pos") + 1).alias("document"), F.col("col").alias("n_tokens"))
    ends = F.array(F.struct(F.col("first").alias("document"), F.col("head").alias("n"), (F.col("separators") > 0).alias("closed")),
                   F.struct((F.col("first") + F.col("separators")).alias("document"), F.col("tail").alias("n"), F.lit(False).alias("closed")))
    cut = placed.select(F.explode(ends).alias("part")).groupBy("part.document").agg(
        F.sum("part.n").alias("n_tokens"), F.max("part.closed").alias("closed"))
    return whole.unionByName(cut.where(F.col("closed") | (F.col("n_tokens") > 0)).select("document", "n_tokens"))
