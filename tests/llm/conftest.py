"""Small made-up texts with odd rows, and the tokenizers' folder."""

from __future__ import annotations

import os
import random

import pytest

DOCS = "doc_id long, text string, source string"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None, str | None]]:
    """Made-up documents: random ones, copies, near copies, a long one, null, empty and white space."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 7)))
    rows = [" ".join(word() for _ in range(pick.randint(1, 120))) for _ in range(60)]
    for i in range(0, 40, 4):
        words = rows[i].split()
        words[len(words) // 2] = "changed"
        rows += [rows[i], " ".join(words), rows[i].upper()]
    rows += [" ".join(word() for _ in range(30_000)), None, "", " \n\t ", "x", "x", "passage " + rows[0] + "\n" + rows[1]]
    return [(i, text, pick.choice(["a", "b", "é", None])) for i, text in enumerate(rows)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def tokenizer():
    """The path of a tokenizer file by its name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
