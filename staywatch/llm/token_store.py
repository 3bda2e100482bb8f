"""Token-id files: one id array for many documents, with Elias-Fano coded boundaries.

A stored folder holds Parquet rows, each a shard of consecutive documents:

``part, shard``
    position of the shard: parts in order, shards in order within a part
``start``
    ids before the shard within its part
``doc_ids``
    ids of the documents, ascending
``width``
    bytes of an id: 2 where the vocabulary allows it, else 4
``ids``
    the ids of all the shard's documents, little-endian, one after another
``ends``
    Elias-Fano code of the number of ids up to each document's end
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywatch.llm.chunks import SPACE, ChunkEncoder, in_groups, strings
from staywatch.llm.corpus import saved, texts
from staywatch.llm.elias_fano import EliasFano

_WORD = f"^ [^{SPACE[1:]}[^ ]*$"
"""A blank, any character but white space, and no other blank."""


def default_tokenizer() -> str:
    """Byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> tuple[ChunkEncoder, int]:
    """An encoder with the byte-level vocabulary file ``tokenizer`` of the tokenizers library, and the vocabulary's size.

    Special tokens in a text are ordinary text. A worker keeps the encoder, with the words it
    remembers, for its next tasks.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = Tokenizer.from_file(tokenizer)
    model.encode_special_tokens = True

    blank = next(letter for letter, b in byte_letters().items() if b == 32)
    opens = np.zeros(max(model.get_vocab().values()) + 1, bool)
    opens[[number for token, number in model.get_vocab().items() if token.startswith(blank)]] = True

    def encode(parts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        # The library is fastest on texts of some length. Words that each start with their only blank make up such texts,
        # and an id whose token starts with a blank is then the first one of its word.
        held = pa.array(parts, pa.large_string())
        word = pc.match_substring_regex(held, _WORD)
        words, others = held.filter(word), strings(held.filter(pc.invert(word)))
        cuts = np.append(np.arange(0, len(words), 100), len(words))
        lines = strings(pc.binary_join(pa.LargeListArray.from_arrays(pa.array(cuts), words), pa.scalar("", pa.large_string())))
        ids = [np.array(line.ids, "<u4") for line in model.encode_batch_fast(lines, add_special_tokens=False)]
        whole = [np.array(text.ids, "<u4") for text in model.encode_batch_fast(others, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, "<u4"), *ids])
        sizes = np.diff(np.append(np.flatnonzero(opens[ids]), len(ids)))
        return strings(words) + others, np.concatenate([ids, *whole]), np.concatenate([sizes, np.array([len(w) for w in whole], np.int64)])

    return ChunkEncoder(encode), model.get_vocab_size()


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0, shard_ids: int = 2_000_000) -> None:
    """Encode every text, append ``end_id``, and write the documents in ascending order of ``doc_id``.

    A shard ends after the document with which it reaches ``shard_ids``. Rows with equal ids
    keep one place each, in any order; null ids come first. ``path`` must not exist.
    """
    tokenizer = tokenizer or default_tokenizer()
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("shard", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)), T.StructField("width", T.IntegerType()),
        T.StructField("ids", T.BinaryType()), T.StructField("ends", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size = text_encoder(tokenizer)
        width = 2 if max(size, end_id + 1) <= 1 << 16 else 4
        end = end_id.to_bytes(width, "little")
        part, shard, start = TaskContext.get().partitionId(), 0, 0
        names, held, sizes, total = [], [], [], 0

        def row() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum(sizes))
            values = [[part], [shard], [start], [names], [width], [b"".join(held)], [ends]]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, arrow)], [f.name for f in arrow])

        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = list(to_arrow_schema(schema))
        for group, found in in_groups(batches, 8_000_000):
            for name, ids in zip(group.column("doc_id").to_pylist(), encoder(found)):
                names.append(name)
                held += [ids.astype(f"<u{width}").tobytes(), end]
                sizes.append(len(ids) + 1)
                total += sizes[-1]
                if total >= shard_ids:
                    yield row()
                    shard, start = shard + 1, start + total
                    names, held, sizes, total = [], [], [], 0
        if names:
            yield row()

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a stored folder: ``doc_id``, ``start`` (ids of all documents before it) and
    ``ids`` (binary: little-endian unsigned 32-bit, the end id included)."""
    shards = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each written part, stored: Spark then sees how small this is and leaves the ids where they are.
    parts = saved(shards.groupBy("part").agg(F.sum(F.length("ids") / F.col("width")).cast("long").alias("n")).select(
        F.col("part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "parts")
    placed = shards.join(parts, "part").select(
        (F.col("before") + F.col("start")).alias("start"), "doc_ids", "width", "ids", "ends")
    kind = shards.schema["doc_ids"].dataType.elementType
    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, width, ids, ends = (batch.column(c)[k].as_py() for c in ("start", "width", "ids", "ends"))
                names = batch.column("doc_ids")[k].values
                ends = EliasFano(ends).select(np.arange(len(names)))
                starts = np.concatenate(([0], ends[:-1]))
                for a in range(0, len(names), 1000):
                    part = [np.frombuffer(ids, f"<u{width}", y - x, x * width).astype("<u4").tobytes()
                            for x, y in zip(starts[a : a + 1000].tolist(), ends[a : a + 1000].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [names.slice(a, 1000), pa.array(starts[a : a + 1000] + start), pa.array(part, pa.binary())], ["doc_id", "start", "ids"])

    return placed.mapInArrow(run, schema)
