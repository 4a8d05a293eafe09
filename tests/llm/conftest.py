"""Documents with irregular rows, shared by the tests of corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import pytest
from invented_texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, band string, name long, key string, component string, _row long, _source string, mix_size string, _copy long, document string"


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """By id: copies, near copies, ties, null, empty, blank, short, very long and multilingual texts."""
    base, longer = prose(1, 120), prose(2, 9000)
    near = base.split()
    near[60] = "changed"
    nearer = list(near)
    nearer[20] = "again"
    return {
        1: base, 2: base.upper().replace("É", "é").replace("Ñ", "ñ"), 3: base, 4: " ".join(near), 5: " ".join(nearer),
        6: None, 7: "", 8: " \n\t ", 9: "one", 10: "ONE", 11: "one two three four", 12: "One two three four",
        13: longer, 14: longer, 15: longer + " end", 16: "x" * 300_000, 17: "x" * 300_000, 18: "x" * 300_001,
        19: "É Ä <|endoftext|> it's 12,345  …\n\n 日本語 🙂 end", 20: "é Ä <|endoftext|> it's 12,345  …\n\n 日本語 🙂 end",
        21: prose(3, 40), 22: prose(4, 6), 23: "a b c d e", 24: "a b c d e a b c d e a b c d e",
    }


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as a table with further columns whose names clash with those that operators use."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or ""), "b", i, "k", "c", 1, "s", "m", 2, "d") for i, t in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def unkeyed_docs(spark):
    """Rows with nulls in every column, and a row that is repeated."""
    rows = [(None,) * 14, (None, "some text without an id", *[None] * 12), (5, "twice", *[None] * 12), (5, "twice", *[None] * 12)]
    return spark.createDataFrame(rows, SCHEMA)
