"""Token counts of whole texts without materialising token ids."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from operator import mul

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.memo import Memo
from fleetstream.session import long_rows

#: A pre-token is a run of spaces and what follows up to the next space. The
#: mark for a space counts as one when it stands in a text.
SPACE_MARK = "▁"
PRE_TOKEN = re.compile(" +[^ ]*")


def token_count(text: Column, model: bytes) -> Column:
    """Number of SentencePiece tokens of a whole text; 0 where it is null or empty.

    ``model`` is the content of the model file. No piece of such a model reaches
    over the start of a pre-token, so counts add up: each text is reduced to the
    frequencies of its pre-tokens, the pieces of each distinct pre-token are
    counted once and kept, and the two are joined and summed in the task that
    holds the text. A join across the cluster would shuffle one row for nearly
    every word instead.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)  # a vocabulary file

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        if any(SPACE_MARK in processor.id_to_piece(i).lstrip(SPACE_MARK) for i in range(processor.get_piece_size())):
            raise ValueError("this model has pieces that reach over a space; its counts don't add up by pre-token")
        # The processor puts back the one space that is left out here.
        pieces = Memo(lambda pre_token: len(processor.encode(pre_token[1:])) if len(pre_token) > 1 else 1)

        def count(value: str | None) -> int:
            if not value:
                return 0
            frequency = Counter(PRE_TOKEN.findall(" " + value.replace(SPACE_MARK, " ")))
            total = sum(map(mul, map(pieces.__getitem__, frequency), frequency.values()))
            pieces.trim()
            return total

        for batch in batches:
            yield pa.array([count(x.as_py()) for x in batch], pa.int64())

    return counts(text)


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = long_rows(spark).read.parquet(f"{root}/documents.parquet")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
