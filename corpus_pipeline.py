"""Training corpus from raw documents: good texts, one of each near copy, no benchmark passages, no credentials, tokenised.

``run`` applies the stages in order; each is written as Parquet and read again, so a
lost executor costs at most one stage. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.llm import byte_bpe, credential_scan, decontamination, quality_rules, simhash
from staywatch.llm.corpus import in_fold, saved
from staywatch.sources.tables import read_table, run_dir


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs``, stored with a number ``row`` for each row, by which rows can be dropped whatever their ids."""
    return saved(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")


def _texts(numbered: DataFrame) -> DataFrame:
    """The texts with their row number in place of the id, as the operators take them."""
    return numbered.select(F.col("row").alias("doc_id"), "text")


def _without(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose row number isn't a ``doc_id`` of ``rows``.

    The numbers are stored first. Spark then knows their size before it chooses the join,
    and shuffles the texts only if there are too many to broadcast.
    """
    dropped = saved(rows.select(F.col("doc_id").alias("row")).distinct(), "dropped")
    return numbered.join(dropped, "row", "left_anti").drop("row")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a quality score of at least 0.3; learns from four fifths of the labels."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_rules.quality_model(docs, labels, ~in_fold(F.col("doc_id"), 5, 0))
    return docs.where(model.score(quality_rules.statistics(docs["text"])) >= 0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group. Every row counts as a document, also with a repeated or null id."""
    rows = _numbered(docs)
    return _without(rows, simhash.near_duplicates(_texts(rows)).where("doc_id <> component_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage that copies a benchmark item, whatever their ids."""
    rows = _numbered(docs)
    return _without(rows, decontamination.copied_passages(_texts(rows), read_table(spark, sf_dir, "benchmark")))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, credentials in their texts replaced by a mark."""
    clean = credential_scan.redact_credentials(docs, credential_scan.learn_formats(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and packed token ``ids`` of every document."""
    return byte_bpe.encode(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", drop_near_copies),
    ("benchmark_copies", drop_benchmark_copies),
    ("credentials", redact_credentials),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus/pipeline/{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
