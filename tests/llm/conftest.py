from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int) -> str:
    """Invented sentences over a small vocabulary."""
    vocabulary = ["river", "stone", "carries", "öl", "night", "paper", "under", "seven", "Lamps", "quiet", "garden", "and"]
    return " ".join(rng.choice(vocabulary) + ("." if i % 9 == 8 else "") for i in range(words)) + "."


def odd_texts() -> list[str | None]:
    """Texts made up for the tests: NULL, empty, blank, short, very long, copies, near copies and shared passages."""
    rng = random.Random(3)
    long, shared = prose(rng, 9_000), prose(rng, 45)
    near = prose(rng, 300)
    texts = [None, "", " \n\t ", "one", "two words", long, shared, f"{prose(rng, 30)}\n{shared}", f"{shared} {prose(rng, 50)}"]
    texts += [near, near, near.replace("night", "day", 1), near + " End.", "ab" * 300, "日本語のテキスト " * 40, "a" * 5_000]
    return texts + [prose(rng, n) for n in (5, 12, 60, 200)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    texts = odd_texts()
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[9], (None, "a row without an id, which says next to nothing at all", None, "x", None)]
    return spark.createDataFrame(rows, SCHEMA).cache()
