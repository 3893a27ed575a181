from __future__ import annotations

import pytest

#: Texts made up for the tests: NULL, empty, blank, very short, repeated, non-Latin, very long.
ODD_TEXTS = [None, "", " \n\t ", "word", "word", "日本語 テキスト", "a" * 50_000, "one two three " * 5_000]


@pytest.fixture
def odd_docs(spark):
    """Odd texts with NULL and repeated ids and columns named like the operators' own."""
    rows = [(i, t, "x", i, 0.5, 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, None, None, None, None, None), (None, "word", None, None, None, None), rows[3]]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, id long, score double, component long"
    )


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
