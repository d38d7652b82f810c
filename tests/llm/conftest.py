"""Small tables of invented text for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, key string, size string"


def prose(seed: int, words: int = 60) -> str:
    """Invented words: the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(words))


def table(spark, rows):
    """``(doc_id, text, source)`` rows with further columns, some named like those operators use inside."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "a", "b", "c") for i, t, s in rows], SCHEMA)


#: Invented rows that any operator must bear: nulls, no words, repeats, one very long word, one long text.
ODD = [(None, None, None), (1, None, "a"), (2, "", "a"), (3, " \n\t", None), (4, "one", "b"), (4, "one", "b"),
       (5, "x" * 50_000, "b"), (6, prose(1, 20_000), "c"), (7, "naïve \U0001F600 text", "c"), (None, "no id here", "c")]


@pytest.fixture(scope="session")
def odd_rows(spark):
    return table(spark, ODD)
