"""The corpus pipeline's stages on small made-up documents: what each removes, changes and leaves."""

from __future__ import annotations

import os

import numpy as np
import pytest
from made_up import made_up

import corpus_pipeline as pipeline
from staywatch.llm import byte_bpe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def folder(spark, scratch_dir):
    """A data folder with labels for documents 1 to 300 and one benchmark item."""
    labels = spark.createDataFrame([(k, int(k <= 150), 0) for k in range(1, 301)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    item = spark.createDataFrame([(1, made_up(900, 40))], "item_id bigint, text string")
    item.write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    return scratch_dir


def documents(spark, rows):
    return spark.createDataFrame([(k, t, "en", "s", None if t is None else len(t)) for k, t in rows], SCHEMA)


def test_rejected_texts_go_and_good_ones_stay(spark, folder):
    good, bad = [made_up(k, 80) for k in range(200)], [made_up(k, 80).replace(" ", " ### ") for k in range(150)]
    docs = documents(spark, [*enumerate(good[:150] + bad, 1), *((None, t) for t in good[150:])])
    got = pipeline.keep_good_texts(spark, docs, folder)
    assert got.columns == docs.columns and sorted(r.text for r in got.collect()) == sorted(good)


def test_one_row_of_equal_texts_stays_whatever_its_id(spark, folder):
    copy, other = made_up(1, 300), made_up(2, 300)
    docs = documents(spark, [(1, copy), (1, copy), (2, copy), (None, copy), (None, copy), (None, other), (1, made_up(3, 300)), (5, None)])
    got = pipeline.drop_near_copies(spark, docs, folder)
    assert got.columns == docs.columns and sorted(str(r.text) for r in got.collect()) == sorted([copy, other, made_up(3, 300), "None"])


def test_benchmark_passages_go_whatever_their_id(spark, folder):
    leak = f"{made_up(4, 50)} {made_up(900, 40)} {made_up(5, 50)}"
    docs = documents(spark, [(1, leak), (None, leak), (1, made_up(6, 200)), (None, made_up(7, 200)), (3, None)])
    got = pipeline.drop_benchmark_copies(spark, docs, folder)
    assert sorted(str(r.text) for r in got.collect()) == sorted([made_up(6, 200), made_up(7, 200), "None"])


def test_credentials_are_marked_and_tokens_spell_the_text(spark, folder):
    text = f'{made_up(8, 30)} password = "abcdefgh12345678" {made_up(9, 30)}'  # made up for this test
    docs = documents(spark, [(1, text), (2, made_up(10, 30)), (None, None)])
    clean = pipeline.redact_credentials(spark, docs, folder)
    rows = {r.doc_id: r for r in clean.collect()}
    assert "[credential]" in rows[1].text and "abcdefgh" not in rows[1].text and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text == made_up(10, 30) and rows[None].text is None
    tokens = {r.doc_id: np.frombuffer(r.ids, "<u4").tobytes() for r in pipeline.tokenise(spark, clean, folder).collect()}
    back = byte_bpe.byte_pairs(byte_bpe.default_ranks()).decode
    assert {k: back(ids).decode() for k, ids in tokens.items()} == {k: r.text or "" for k, r in rows.items()}


def test_all_stages_run_in_a_row(spark, folder):
    docs = [(k, made_up(k, 80)) for k in range(1, 151)] + [(k, made_up(k, 80).replace(" ", " ### ")) for k in range(151, 301)]
    docs += [(301, made_up(1, 80)), (302, f"{made_up(4, 50)} {made_up(900, 40)}")]
    documents(spark, docs).write.parquet(os.path.join(folder, "documents.parquet"))
    kept = [r.doc_id for r in pipeline.run(spark, folder).collect()]
    assert len(kept) == 150 and set(kept) - {1, 301} == set(range(2, 151))
