from __future__ import annotations

import pytest

# Invented texts: nulls, empty and one-word texts, repeated rows, odd spaces and a long text.
ODD_TEXTS = [None, "", " \t\n ", "one", "one", "Ünï côdé wörds — 12", "a\tb\x0bc\r\nd  e", "x " * 30_000,
             "the cat sat on the mat\nthe cat sat on the mat\n\nthe cat sat on the mat"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts above with null and repeated ids, and a column that clashes with results."""
    rows = [(None if i == 3 else i // 2 if i == 5 else i, t, None if i % 3 else "en", "s", 7)
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
