from __future__ import annotations

import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a document table, with a clashing extra column, from texts numbered from 0."""

    def build(texts, sources=None):
        sources = sources or ["s"] * len(texts)
        rows = [(i, t, None, s, None, "extra") for i, (t, s) in enumerate(zip(texts, sources))]
        return spark.createDataFrame(rows, f"{DOCUMENT}, words string")

    return build


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
