"""Small tables of documents, built by the tests."""

from __future__ import annotations

import pytest

# Texts that operators must take: none, empty, blank, without words, one word, other scripts, control characters.
ODD_TEXTS = [None, "", "  \n\t ", "?!", "word", "日本語 テキスト。 ÉÈ ß", "a\x01b  c\r\n\nd", "<|endoftext|> </s> it's 12.50"]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds (doc_id, text) with further columns whose names operators use inside."""

    def build(rows):
        table = spark.createDataFrame([(i, t, "x", 1, 2.5) for i, t in rows], "doc_id long, text string, row string, id int, spans double")
        return table.repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Odd texts, each once without an id and twice under one id."""
    return [(i, t) for n, t in enumerate(ODD_TEXTS) for i in (None, n, n)]
