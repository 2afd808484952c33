"""Small made-up documents, with the odd rows that every text operator has to take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, source string, id string, size string, spans string, n_chars bigint"


def prose(seed: int, words: int) -> str:
    """Made-up text without meaning."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "ré", "tu", "mi", "sen"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """By id: copies, near copies, a shared passage, a long text, and null, empty and blank ones."""
    shared, base = prose(1, 60), prose(2, 300)
    words = base.split()
    words[150] = "changed"
    return {
        1: base, 2: base, 3: " ".join(words), 4: None, 5: "", 6: " \n\t ", 7: "one", 8: f"{prose(3, 40)} {shared} {prose(4, 40)}",
        9: f"{prose(5, 30)}\n{shared}\n{prose(6, 30)}", 10: prose(7, 20_000), 11: "ab" * 400, 12: "Released under the MIT License.", 13: "é" * 130,
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use inside; sources include a null."""
    rows = [(i, t, None if i == 7 else f"s{i % 3}", "x", "y", None, None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
