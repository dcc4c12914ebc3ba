"""Small documents made up for the tests, odd ones included, and tables built from them."""

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="vocabulary files are not given")

BASE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen " * 3
LINE = "This line of more than forty characters is repeated often."
TEXTS = [
    None, "", " \n\t ", "a", "Word's end!  ΑΣ <|endoftext|> été 12", BASE, BASE, BASE.upper(), BASE + "more",
    BASE.replace("seven", "7", 1), "x " * 30_000, "a" * 20_000, *[f"{LINE}\nnumber {i}" for i in range(6)],
    f"  {LINE.upper()} \nlast", "é" * 39 + "\n" + "é" * 40, "▁ two  spaces\r\n", "\u0000 \U0001f600 ﬁ",
]


def documents(spark, texts=TEXTS, copies=1):
    rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows * copies, SCHEMA)


def with_odd_columns(docs):
    """The same rows with columns whose names operators might use themselves."""
    return docs.selectExpr("*", "1 AS doc", "2 AS key", "3 AS node", "4 AS n", "5 AS ids", "6 AS `a.b`", "7 AS row")
