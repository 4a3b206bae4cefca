"""Small made-up documents with the odd rows that every corpus job has to bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, hash string, key string, size string, row string"


def prose(seed: int, words: int) -> str:
    """Made-up words in a fixed order."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghijklmnoprstuvwyzéß") for _ in range(rnd.randint(2, 9))) for _ in range(words))


def table(spark, rows):
    """Documents of (id, text, source); the other columns only have names that operators may use inside."""
    return spark.createDataFrame([(i, t, None, s, 0, "x", "x", "x", "x", "x") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and blank texts, a very long one, copies, near copies, shared passages, repeated rows."""
    base, passage = prose(1, 300), prose(2, 90)
    near = base.split(" ")
    near[150] = "changed"
    rows = [(1, base, "a"), (2, base.replace(" ", "\n "), "b"), (3, " ".join(near), None), (4, None, "a"), (5, "", None), (6, " \n\t", "b"),
            (7, "one", "a"), (8, "One", "c"), (9, prose(3, 20_000), "a"), (10, prose(4, 80) + passage + prose(5, 50), "c"),
            (11, prose(6, 120) + passage, "a"), (12, "Same line\n" + prose(7, 60) + "\n same LINE ", "b"), (13, "same line", "b"),
            (14, passage + "\n" + passage, "c"), (None, base, "a"), (None, None, None), (15, prose(8, 70), "a"), (15, prose(8, 70), "a")]
    return rows
