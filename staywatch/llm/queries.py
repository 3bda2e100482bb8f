"""The corpus operators applied to stored tables, one function for each report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.llm import (
    byte_bpe, credential_scan, decontamination, language_model, line_frequency, quality_rules, simhash, source_mix, token_alignment, token_store, toxicity)
from staywatch.llm.corpus import in_fold, saved
from staywatch.sources.tables import read_table, run_dir


def line_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document, and its text without frequent lines.

    A text fails the base rules with fewer than 10 words, or when over a fifth of its
    words stand in repeated runs of five.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return line_frequency.check_lines(read_table(spark, data_dir, "documents"), failed)


def benchmark_copies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that copy a benchmark item."""
    return decontamination.copied_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def byte_bpe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    coded = byte_bpe.decode(byte_bpe.encode(read_table(spark, data_dir, "documents")))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_rules.quality_model(docs, labels, ~in_fold(F.col("doc_id"), 5, 0))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), quality_rules.statistics(F.col("text")).alias("stats"))
    scored = scored.select("doc_id", "held_out", model.score(F.col("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def token_store_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in freshly written token files."""
    path = run_dir(spark, "corpus/token_store")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def credentials_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = credential_scan.find_credentials(docs, credential_scan.learn_formats(docs))
    names = F.array(*[F.lit(k) for k in credential_scan.KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def toxicity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with its offending sentences; a third of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = in_fold(F.col("doc_id"), 3, 1)
    scored = toxicity.score_documents(docs, toxicity.learn_sentences(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "offending")


def language_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a tenth of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 10, 0)
    return language_model.score_texts(docs, ~held_out).withColumn("held_out", held_out)


def source_mix_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document; weights 5, 2 and 1 in turn, no source more than three times."""
    sizes = source_mix.measured(read_table(spark, data_dir, "documents"))
    targets = saved(source_mix.source_targets(sizes, weights=(5, 2, 1), repeats=3), "source_targets")
    return source_mix.taken_words(sizes, targets, source_mix.mix_sources(sizes, targets))


def token_alignment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of two tokenizers on every document: counts, and a digest of the groups."""
    aligned = token_alignment.align_tokens(read_table(spark, data_dir, "documents"))
    return aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
