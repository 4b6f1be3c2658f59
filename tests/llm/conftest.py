"""Small tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

# The last two columns have names that the operators also use for their results.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, "
          "component_id string")
ENGLISH = "the quick river of green stones and then another house with windows over there while people were walking".split()
GERMAN = "der schnelle fluß und die grünen steine mit einem haus für menschen über straßen nicht weit von hier".split()


def sentence(words: list[str], seed: int, length: int = 40) -> str:
    return " ".join(random.Random(seed).choices(words, k=length))


def table(spark, texts, first: int = 0):
    """Documents of the given texts, with every other column filled."""
    rows = [(first + i, t, "en", f"site{i % 3}", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank and very long texts, repeated rows, and nulls in every column."""
    rows = [(1, None, None, None, None, None, None), (2, "", "en", "a", 0, "s", "c"), (3, " \n\n ", "de", "b", 4, "s", "c"),
            (4, sentence(ENGLISH, 1, 60_000), "en", "a", 1, "s", "c"), (5, sentence(ENGLISH, 2), "en", "b", 1, "s", "c"),
            (6, sentence(GERMAN, 3), "de", None, 1, None, "c"), (7, sentence(GERMAN, 3), "de", "a", 1, "s", None),
            (8, "x" * 50_000, "en", "a", 1, "s", "c"), (9, "12 34 --", None, "b", 8, "s", "c"),
            (None, "no key", "en", "a", 6, "s", "c"), (5, sentence(ENGLISH, 2), "en", "b", 1, "s", "c")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
