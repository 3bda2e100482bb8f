"""User names: one profile per user, and names that look like typing errors of each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.grammar import trim_controls
from staywatch.operators.activity import nfc
from staywatch.sources.tables import work_dir


def _normalised(sessions: DataFrame) -> DataFrame:
    """Counts and stay totals of each stored ``name`` and ``gender``, with ``user``, the name's NFC form."""
    counted = sessions.groupBy("name", "gender").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("stay_time").cast("long")).alias("stay"))
    return counted.withColumn("user", nfc(F.col("name")))


def segment_meaning(label: Column) -> Column:
    """``female`` or ``male`` for a gender label that means it (its first letter too, blanks and case aside), else null."""
    plain = F.lower(trim_controls(label))
    return F.when(plain.isin("female", "f"), "female").when(plain.isin("male", "m"), "male")


def user_profiles(sessions: DataFrame) -> DataFrame:
    """One row per user: the segment that most of its messages mean, its spellings, messages and stay, and what reports miss.

    ``missed`` is the stay under labels that aren't exactly the segment, which an exact filter leaves out; it is null
    without a segment, as on a tie.
    """
    rows = _normalised(sessions).withColumn("meaning", segment_meaning(F.col("gender")))
    count = lambda segment: F.coalesce(F.sum(F.when(F.col("meaning") == segment, F.col("n"))), F.lit(0))
    stay = lambda segment: F.coalesce(F.sum(F.when(F.col("gender") == segment, F.col("stay"))), F.lit(0))
    users = rows.groupBy("user").agg(
        count("female").alias("f"), count("male").alias("m"), stay("female").alias("f_stay"), stay("male").alias("m_stay"),
        F.count_distinct("name").alias("spellings"), F.sum("n").alias("messages"), F.sum("stay").alias("total"))
    segment = F.when(F.col("f") > F.col("m"), "female").when(F.col("m") > F.col("f"), "male")
    exact = F.when(F.col("f") > F.col("m"), F.col("f_stay")).when(F.col("m") > F.col("f"), F.col("m_stay"))
    return users.select(F.col("user").alias("name"), segment.alias("segment"), "spellings", "messages", "total", (F.col("total") - exact).alias("missed"))


def similar_names(sessions: DataFrame) -> DataFrame:
    """Pairs of users whose names differ by one inserted, removed or replaced character, with their messages and stay.

    Every name is listed once for each character, without that character. Names of which the same is left at the same
    place differ there only; a name that equals what is left of another lacks one character. Hashes of what is left
    find both by equality, so names are never compared all with all, and the texts themselves confirm each pair.
    """
    work_dir(sessions.sparkSession)  # sets the checkpoint folder if the session has none
    users = _normalised(sessions).groupBy("user").agg(F.sum("n").alias("messages"), F.sum("stay").alias("total"))
    users = users.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    without = lambda name, at: F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name)))
    shorter = users.where("user <> ''").select("id", "user", F.explode(F.sequence(F.lit(1), F.length("user"))).alias("at")).select(
        "id", "at", F.xxhash64(without(F.col("user"), F.col("at"))).alias("left"))
    replaced = shorter.join(shorter.select(F.col("id").alias("other"), "at", "left"), ["at", "left"]).where("id < other")
    lacking = shorter.join(users.select(F.col("id").alias("other"), F.xxhash64("user").alias("left")), "left")
    pairs = replaced.select("id", "other", "at", F.lit(True).alias("same_length")).union(lacking.select("id", "other", "at", F.lit(False))).groupBy(
        "id", "other", "same_length").agg(F.min("at").alias("at"))
    side = lambda mark: users.select(*[F.col(c).alias(f"{c}_{mark}") for c in users.columns])
    found = pairs.join(side("x"), F.col("id") == F.col("id_x")).join(side("y"), F.col("other") == F.col("id_y"))
    rest = without(F.col("user_x"), F.col("at"))
    found = found.where(rest == F.when(F.col("same_length"), without(F.col("user_y"), F.col("at"))).otherwise(F.col("user_y")))
    first = F.col("user_x") < F.col("user_y")
    pick = lambda column, a, b: F.when(first, F.col(f"{column}_{a}")).otherwise(F.col(f"{column}_{b}"))
    return found.select(
        pick("user", "x", "y").alias("name_a"), pick("user", "y", "x").alias("name_b"), pick("messages", "x", "y").alias("messages_a"),
        pick("messages", "y", "x").alias("messages_b"), pick("total", "x", "y").alias("total_a"), pick("total", "y", "x").alias("total_b"))
