"""Cross-document line frequency and basic text counts, as DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.llm.corpus import bound, saved, words_of


def _repeated_window_words(docs: DataFrame, window: int) -> DataFrame:
    """Replace ``words`` by ``n_repeat_words``: words in runs of ``window`` words that the text has twice or more.

    Runs are compared by a 64-bit hash. Only texts with a repeated run are sorted.
    """
    docs = docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    runs = F.transform(F.sequence(F.lit(0), F.size("hashes") - window), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(window)]))
    docs = docs.withColumn("runs", F.when(F.size("hashes") >= window, runs)).drop("hashes")
    repeats = F.size("runs") > F.size(F.array_distinct("runs"))
    docs = docs.withColumn("runs", F.when(repeats, F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    found = F.filter("runs", lambda r, k: (r["h"] == F.get("runs", k - 1)["h"]) | (r["h"] == F.get("runs", k + 1)["h"]))
    docs = docs.withColumn("runs", found)
    docs = docs.withColumn("runs", F.array_sort(F.transform("runs", lambda r: r["i"])))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    covered = F.aggregate("runs", start, lambda a, i: F.struct(
        (i + window).alias("end"), (a["total"] + i + window - F.greatest(i, a["end"])).alias("total")))
    return docs.withColumn("n_repeat_words", F.coalesce(covered["total"], F.lit(0).cast("long"))).drop("runs")


def text_counts(docs: DataFrame, window: int = 5) -> DataFrame:
    """The rows of ``docs(text, ...)`` with the text replaced by counts.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``. All are 0 for a null or empty text.
    """
    text = F.coalesce("text", F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    docs = docs.withColumns({
        "words": words_of(text),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "lines": with_word,
    }).drop("text")
    docs = docs.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    }).drop("lines")
    return _repeated_window_words(docs, window)


def _lines(docs: DataFrame, host: str) -> DataFrame:
    """Every line with a word: its document's id, host and text hash, its place, its hash without case and spacing."""
    lines = docs.select("doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.withColumn("line", words_of(F.lower("line"))).where(F.size("line") > 0).withColumn("line", F.xxhash64("line"))


def frequent_lines(docs: DataFrame, host: str, documents: int) -> DataFrame:
    """``host, line`` of line hashes in over ``documents`` different texts of a host, whatever its size.

    Equal texts count once, so copies of a document don't turn its lines into boilerplate.
    """
    counts = _lines(docs, host).groupBy("host", "line").agg(F.count_distinct("text_hash").alias("n"))
    return counts.where(F.col("n") > documents).select("host", "line")


def remove_lines(docs: DataFrame, host: str = "source", documents: int = 10) -> DataFrame:
    """``doc_id``, ``text`` and ``clean_text`` for every row of ``docs``.

    ``clean_text`` is the text without the lines of :func:`frequent_lines`, the others as they
    were and in their order. A null host is a host; a null text stays null.
    """
    lines, often = _lines(docs, host), frequent_lines(docs, host, documents)
    same = lines["host"].eqNullSafe(often["host"]) & (lines["line"] == often["line"])
    found = lines.join(often, same).groupBy(lines["doc_id"].alias("id"), lines["host"].alias("at"), F.col("text_hash").alias("hash")).agg(
        F.collect_set("place").alias("places"))
    found = saved(found, "frequent_lines")  # if it is small, Spark now broadcasts it and leaves the texts where they are
    rows = docs.select("doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("text_hash"), "text")
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")) & F.col("host").eqNullSafe(F.col("at")), "left")
    rest = bound(F.split("text", "\n"), lambda held: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(held) - 1), "places"), lambda k: F.get(held, k)), "\n"))
    return joined.select("doc_id", "text", F.when(F.col("places").isNull(), F.col("text")).otherwise(rest).alias("clean_text"))


def check_lines(docs: DataFrame, failed: Column, host: str = "source", documents: int = 10, least_left: float = 0.3) -> DataFrame:
    """Text counts, a verdict and the cleaned text for every row of ``docs``.

    Frequent lines are removed as boilerplate by :func:`remove_lines`; a document left with less
    than ``least_left`` of its words is depleted. Returns ``doc_id``, the counts of
    :func:`text_counts` over the whole text, ``left_share``, ``base_failed`` (``failed`` over the
    counts), ``kept`` and ``clean_text``. Rows with the same id, host and text share their verdict.
    """
    counted = text_counts(remove_lines(docs, host, documents).withColumn(
        "n_left", F.when(F.col("clean_text") != F.col("text"), F.size(words_of(F.col("clean_text"))))))
    left = F.coalesce(F.col("n_left") / F.col("n_words"), F.lit(1.0))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        left.alias("left_share"), failed.alias("base_failed"), (~failed & (left >= least_left)).alias("kept"), "clean_text")
