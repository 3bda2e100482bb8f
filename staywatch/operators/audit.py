"""Comparison of an archive with the log it was copied from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywatch.operators import ordered
from staywatch.operators.messages import IDENTITY
from staywatch.operators.offsets import POSITION_KEY

BLOCK = ["topic", "partition", "block"]


def archive_audit(log: DataFrame, archive: DataFrame, width: int = 1 << 14) -> DataFrame:
    """Runs of log messages that the archive lacks (``missing``) or holds otherwise (``changed``).

    Messages of both tables meet once, each as its identity and a 64-bit hash of its other columns, nulls told apart.
    Returns ``topic, partition, first_offset, last_offset, status, messages`` of each longest run of one fault.
    Absent offsets don't end a run, a sound message does. Messages only in the archive are no fault. Runs are
    formed within blocks of ``width`` offsets, and only those at the edge of a block are joined up, so a
    partition that is missing as a whole is never one task.
    """
    columns = [c for c in log.columns if c not in IDENTITY]
    content = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    both = log.select(*IDENTITY, content.alias("own")).unionByName(archive.select(*IDENTITY, content.alias("copy")), allowMissingColumns=True)
    # copies of a message have the same hash, so any of them will do
    held = both.groupBy(*IDENTITY).agg(F.max("own").alias("own"), F.max("copy").alias("copy")).where("own is not null")
    status = F.when(F.col("copy").isNull(), "missing").when(F.col("own") != F.col("copy"), "changed").otherwise("sound")
    rows = held.select(*IDENTITY, ordered.chunk_of(F.col("offset"), width).alias("block"), status.alias("status"))
    order = Window.partitionBy(*BLOCK).orderBy("offset")
    rows = rows.withColumns({"new": F.coalesce(F.lag("status").over(order) != F.col("status"), F.lit(True)).cast("int"), "last": F.lead("offset").over(order).isNull()})
    runs = rows.withColumn("run", F.sum("new").over(order)).groupBy(*BLOCK, "run", "status").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"),
        F.max("last").alias("closes")).withColumn("opens", F.col("run") == 1)
    result = [*POSITION_KEY, "first_offset", "last_offset", "status", "messages"]
    order = Window.partitionBy(*POSITION_KEY).orderBy("first_offset")  # one or two rows for each block, sound runs too
    before = lambda name: F.lag(name).over(order)
    goes_on = before("closes") & F.col("opens") & (before("status") == F.col("status"))
    edges = runs.where("opens or closes").withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    edges = edges.withColumn("run", F.sum("new").over(order)).groupBy(*POSITION_KEY, "status", "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("messages").alias("messages"))
    inner = runs.where("not opens and not closes")
    return inner.select(result).unionByName(edges.select(result)).where("status <> 'sound'")
