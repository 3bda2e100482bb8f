"""Archive files laid out so that one user's history or one hour of traffic lies in few of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions import codec, grammar
from staywatch.functions.timeutil import micros
from staywatch.operators.messages import IDENTITY, distinct_messages


def with_name(log: DataFrame) -> DataFrame:
    """Adds ``name``, the user of a valid payload, else null."""
    text = codec.utf8_text(F.col("value"))
    return log.withColumn("name", F.when(grammar.line_is_valid(text), F.substring_index(text, ",", 1)))


def _place() -> Column:
    return F.struct(F.coalesce("name", F.lit("")).alias("name"), F.col("timestamp").alias("at"))


def name_slices(named: DataFrame, slices: int, sample: int = 10_000) -> Column:
    """The slice of a message: ``slices`` ranges of (name, time) with about as many messages each.

    Their bounds come from ``sample`` messages chosen by the hash of their identity, whatever the size of the
    log. A name with more messages than a slice holds is cut by time.
    """
    chosen = named.select(F.xxhash64(*IDENTITY).alias("hash"), *IDENTITY, _place().alias("place")).orderBy("hash", *IDENTITY).limit(sample)
    places = chosen.select(F.col("place.name").alias("name"), micros(F.col("place.at")).alias("us")).collect()
    # code points order as UTF-8 bytes do, which is how Spark compares strings
    places = sorted((p.name, p.us) for p in places if p.us is not None)
    bounds = sorted({places[k * len(places) // slices] for k in range(1, slices)}) if places else []
    name, us = F.coalesce("name", F.lit("")), micros(F.col("timestamp"))
    return sum((((name > n) | ((name == n) & (us >= at))).cast("int") for n, at in bounds), F.lit(0))


def write_by_user_and_time(log: DataFrame, path: str, slices: int = 16) -> None:
    """Write each message of ``log`` once, with its ``name``, to ``slices`` squared files of about equal size.

    Messages follow a curve that runs through the slices of names one after another, forward in time
    through one and backward through the next. A file is a stretch of that curve: it holds few names and a short
    time, also where it reaches from one slice into the next. Rows in a file are ordered by name and time, so
    readers also skip parts of it. ``path`` must not exist.
    """
    named = with_name(distinct_messages(log))
    us = micros(F.col("timestamp"))
    curve = named.withColumn("slice", name_slices(with_name(log), slices)).withColumn("along", F.when(F.col("slice") % 2 == 0, us).otherwise(-us))
    files = curve.repartitionByRange(slices * slices, "slice", "along", *IDENTITY).sortWithinPartitions("name", "timestamp")
    files.drop("slice", "along").write.option("maxRecordsPerFile", 0).parquet(path)
