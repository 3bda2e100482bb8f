"""Made-up texts and document tables for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, item_id string, n int"
WORDS = "river stone cloud ember field harbour lantern meadow orchard pebble quarry ridge saddle timber valley willow".split()


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def table(spark, texts, source="h"):
    """Documents numbered from 1, with extra columns whose names clash with results."""
    return spark.createDataFrame([(k + 1, t, None, source, None, "x", None, 3) for k, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "one", "same text here", "same text here", "a" * 3000, made_up(1, 5000), "ß é\x1c日本   x  y   z", "\0"]
