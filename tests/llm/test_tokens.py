import os
import random

import pytest
from cases import TEXTS, documents, needs_tokenizers, with_odd_columns
from pyspark.sql import functions as F

from fleetstream.llm import bpe
from fleetstream.llm.token_counts import token_count

pytestmark = needs_tokenizers


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_ids_and_text_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(_file("word_bpe_49k.json"))
    rng = random.Random(3)
    parts = ["th", "in", "'s", "É", "Σ", "中", " ", "\n", "12", "!!", "<|endoftext|>", "😀", "́", "aaaa", "\x1c"]
    texts = [*TEXTS, *["".join(rng.choices(parts, k=12)) for _ in range(500)]]
    tokenizer = bpe.WordTokenizer.from_file(_file("word_bpe_49k.json"))
    coded = bpe.encode(with_odd_columns(documents(spark, texts)), tokenizer, decoded="joined")
    for row in coded.select("doc_id", "ids", "joined", bpe.decode(F.col("ids"), tokenizer).alias("back")).collect():
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.back == row.joined == library.decode(expected, skip_special_tokens=False)
    assert bpe.encode(documents(spark, []), tokenizer).count() == 0


def test_automaton_allows_only_what_merges_leave(spark):
    automaton = bpe.TokenAutomaton(2)
    pair = automaton.add_merge(0, 0)
    # "aaa" is merged from the left: the pair comes first.
    assert automaton.has_arc(pair, 0) and automaton.has_arc(pair, pair)
    assert not automaton.has_arc(0, 0) and not automaton.has_arc(0, pair)


def test_counts_equal_the_sentencepiece_library(spark):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    with open(_file("piece_bpe_32k.model"), "rb") as f:
        counted = documents(spark).select("doc_id", token_count(F.col("text"), f.read()).alias("n"))
    assert {r.doc_id: r.n for r in counted.collect()} == {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}
