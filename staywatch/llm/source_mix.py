"""Mixing sources to target weights, as DataFrame expressions only.

A source's documents are laid end to end and cut into blocks of a fixed number of words. An output
shard is a row of slots, each of which takes one block. Every pass over a source takes its blocks in
another pseudorandom order, so a block returns only after all others had their turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywatch.llm.corpus import saved, words_of

_CHUNKS = 1 << 10
"""Parts in which the documents of a source are added up, so that no task has to hold all of them."""
_SLOTS = 1 << 12
"""Slots that are made in one row's place."""


def measured(docs: DataFrame) -> DataFrame:
    """``row, doc_id, source, mark, size`` of every row of ``docs``, stored: a number for the row, a hash of
    its id and text, and its number of words (0 for a null text)."""
    rows = docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("mark"),
                       F.size(words_of(F.coalesce("text", F.lit("")))).cast("long").alias("size"))
    return saved(rows.withColumn("row", F.monotonically_increasing_id()), "measured")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], repeats: int) -> DataFrame:
    """``number, source, source_size, target`` for every source of ``sizes(source, size)``.

    Sources are numbered by code point, null last, and take ``weights`` in turn. Targets share the sum of
    all sizes by weight, but none exceeds ``repeats`` times its source's size; what that leaves over goes to
    the others by weight. With sources ordered by size per weight, those at their limit come first, and
    the level that the rest reach is the greatest that any cut of this order gives.
    """
    # one row for each source
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("number", F.lit(len(weights))))
    totals = totals.withColumn("number", number).withColumn("weight", weight).withColumn("limit", F.col("source_size") * repeats)
    every = Window.partitionBy()
    fuller = Window.orderBy(F.col("limit") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    left = lambda value, all_of: F.sum(all_of).over(every) - F.coalesce(F.sum(value).over(fuller), F.lit(0))
    totals = totals.withColumn("level", left("limit", "source_size") / left("weight", "weight"))
    target = F.least(F.col("limit").cast("double"), F.max("level").over(every) * F.col("weight"))
    return totals.select("number", "source", "source_size", target.alias("target"))


def shuffled(index: Column, size: Column, key: Column, rounds: int = 24) -> Column:
    """``index`` moved by a pseudorandom permutation of the numbers below ``size`` that ``key`` selects.

    Each round of the swap-or-not shuffle pairs every number with another one, and a hash of the pair
    decides whether the two change places.
    """

    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(key, turn) - x, size)
        return F.when(F.xxhash64(key, turn, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap)


def draw_slots(targets: DataFrame, block: int, shard_blocks: int, seed: int) -> DataFrame:
    """``shard, slot, number, block, words``: which block of which source each slot takes, and how much of it.

    A source has as many slots as its target needs; the last one takes what is left, so targets are met to a
    word. Each slot falls on a shard at random, which makes a source's counts over the shards one multinomial
    draw with a fixed sum. There are about ``shard_blocks`` slots to a shard. Slot ``i`` of a pass takes the
    block at place ``i`` of that pass's permutation; a source's last, shorter block ends every pass.
    """
    shards = F.greatest(F.lit(1), F.round(F.sum("target").over(Window.partitionBy()) / (block * shard_blocks)).cast("long"))
    own = targets.where("source_size > 0").select(
        "number", "source_size", F.floor("target").alias("aim"), shards.alias("shards"), F.ceil(F.col("source_size") / block).alias("in_pass"))
    passes = F.floor(F.col("aim") / F.col("source_size"))
    rest = F.col("aim") - passes * F.col("source_size")
    own = own.withColumns({"passes": passes, "rest": rest, "slots": passes * F.col("in_pass") + F.ceil(rest / block)}).where("slots > 0")
    # a source's slots are made in parts, so that a large one isn't unrolled in one task
    parts = own.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / _SLOTS))))
    parts = parts.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "number", "part")
    last = F.least(F.col("slots"), (F.col("part") + 1) * _SLOTS) - 1
    slots = parts.withColumn("slot", F.explode(F.sequence(F.col("part") * _SLOTS, last)))
    turn, place = F.floor(F.col("slot") / F.col("in_pass")), F.pmod("slot", "in_pass")
    whole = F.floor(F.col("source_size") / block)
    slots = slots.withColumns({"turn": turn, "place": place, "whole": whole, "key": F.xxhash64(F.lit(seed), "number", turn)})
    taken = F.when(F.col("place") < F.col("whole"), shuffled(F.col("place"), F.col("whole"), F.col("key"))).otherwise(F.col("place"))
    words = F.when(F.col("turn") < F.col("passes"), F.lit(block)).otherwise(F.least(F.lit(block), F.col("rest") - F.col("place") * block))
    shard = F.pmod(F.xxhash64(F.lit(seed), "number", "slot", F.lit("shard")), "shards")
    return slots.select(shard.alias("shard"), "slot", "number", taken.alias("block"), words.alias("words"))


def _pieces(sizes: DataFrame, targets: DataFrame, block: int) -> DataFrame:
    """``number, block`` and the words ``first`` to ``last`` (exclusive, within the block) for every part of a document in a block.

    ``offset`` is the document's word at which the part starts. Documents lie in the order of their mark.
    """
    numbered = sizes.where("size > 0").join(targets.select("number", F.col("source").alias("of")), F.col("source").eqNullSafe(F.col("of")))
    numbered = numbered.select("row", "doc_id", "mark", "size", "number", F.pmod("mark", F.lit(_CHUNKS)).alias("chunk"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    inner = F.coalesce(F.sum("size").over(before(Window.partitionBy("number", "chunk").orderBy("mark", "doc_id", "size"))), F.lit(0))
    outer = F.coalesce(F.sum("words").over(before(Window.partitionBy("number").orderBy("chunk"))), F.lit(0))
    chunks = numbered.groupBy("number", "chunk").agg(F.sum("size").alias("words")).select("number", "chunk", outer.alias("outer"))
    placed = numbered.withColumn("inner", inner).join(chunks, ["number", "chunk"]).withColumn("start", F.col("outer") + F.col("inner"))
    end = F.col("start") + F.col("size")
    cut = placed.withColumn("end", end).withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))))
    edge = F.col("block") * block
    first = F.greatest(F.col("start"), edge)
    return cut.select("row", "doc_id", "mark", "number", "block", (first - F.col("start")).alias("offset"),
                      (first - edge).alias("first"), (F.least(F.col("end"), edge + block) - edge).alias("last"))


def mix_sources(sizes: DataFrame, targets: DataFrame, block: int = 128, shard_blocks: int = 8192, seed: int = 1) -> DataFrame:
    """The mix as parts of documents: what each slot of each output shard holds.

    ``sizes`` comes from :func:`measured` and ``targets`` from :func:`source_targets`. Returns ``shard, number, slot``;
    ``first``, the part's place in its slot; ``row, doc_id, mark`` of its document; ``offset``, the document's word at
    which it starts; and its ``n_words``. The same documents and ``seed`` give the same mix.
    """
    # there are far more slots than the few rows that Spark sees them made from, so it must not broadcast them
    slots = draw_slots(targets, block, shard_blocks, seed).hint("merge")
    found = _pieces(sizes, targets, block).join(slots, ["number", "block"])
    n = F.least("last", "words") - F.col("first")
    return found.where(n > 0).select("shard", "number", "slot", "first", "row", "doc_id", "mark", "offset", n.alias("n_words"))


def taken_words(sizes: DataFrame, targets: DataFrame, mix: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``sizes``: the words that ``mix`` takes of it, repeats counted."""
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    own = targets.select(F.col("source").alias("of"), "source_size", "target")
    return sizes.join(own, F.col("source").eqNullSafe(F.col("of"))).join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``shard, number, slot, text``: the words of every slot of ``mix``, joined by blanks."""
    words = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("mark"), words_of(F.col("text")).alias("held")).where(
        F.size("held") > 0).dropDuplicates(["doc_id", "mark"]).select(F.col("doc_id").alias("id"), F.col("mark").alias("of"), "held")
    part = F.slice("held", (F.col("offset") + 1).cast("int"), F.col("n_words").cast("int"))
    found = mix.join(words, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("of"))).select(
        "shard", "number", "slot", F.struct("first", F.array_join(part, " ").alias("text")).alias("part"))
    return found.groupBy("shard", "number", "slot").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["text"]), " ").alias("text"))
