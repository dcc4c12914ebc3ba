"""Benchmark passages in documents, found by spaced seeds.

A seed is a fixed mask over consecutive words: only some places count, so a
passage still hits when words at the other places were replaced. Seeds of documents and
of benchmark items are joined, and around each hit the words are compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.id_filter import BITS, filter_bits, unpacked
from fleetstream.llm.words import run_hashes, word_hasher
from fleetstream.session import long_rows

#: Places that count. The first mask alone hits every 13 words of which at most two were replaced;
#: together they hit every whole item of ``SHORTEST`` words or more that agrees in the share below.
MASKS = ((0, 1, 3, 6, 7), (0, 1, 4, 6, 7), (0, 1, 2, 4, 5))
#: Words of the shortest item, and of the shortest text that is looked at.
SHORTEST = 8
#: Length of a passage that counts as copied, in words, and the share that must agree.
PASSAGE = 13
SHARE = 0.8
#: Words kept on each side of the start of a seed.
REACH = PASSAGE - 1

SEED = "array<struct<seed:long,at:int,around:binary>>"


def _seeds(text: Column, wanted: np.ndarray | None = None) -> Column:
    """Seeds of a text with the hashed words around each; only those in the filter ``wanted``."""
    shared = None if wanted is None else SparkSession.active().sparkContext.broadcast(wanted)

    @F.arrow_udf(SEED)
    def seeds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = word_hasher()
        bits = None if shared is None else unpacked(shared.value)
        shift = np.uint64(64 - BITS)
        for batch in batches:
            counts, found, places, around = [0], [], [], []
            for value in batch:
                words = hashes(value.as_py())
                padded = None
                n = 0
                for mask in MASKS if len(words) >= SHORTEST else ():
                    seed = run_hashes(words, mask)
                    at = np.arange(len(seed)) if bits is None else np.flatnonzero(bits[seed >> shift])
                    if len(at):
                        if padded is None:
                            # Zero stands for "no word here".
                            padded = np.concatenate([np.zeros(REACH, np.uint64), words, np.zeros(PASSAGE, np.uint64)])
                        window = np.lib.stride_tricks.sliding_window_view(padded, REACH + PASSAGE)[at]
                        found.append(seed[at])
                        places.append(at)
                        around.extend(w.tobytes() for w in window)
                        n += len(at)
                counts.append(n)
            one = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
            rows = pa.StructArray.from_arrays(
                [pa.array(one(found, np.uint64).view(np.int64)), pa.array(one(places, np.int32)),
                 pa.array(around, pa.binary())], ["seed", "at", "around"])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), rows)

    return seeds(text)


def _best_passage(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """Best run of ``PASSAGE`` words around a hit that agrees in enough places.

    ``first`` and ``last`` are offsets from the hit; all are null if no run suffices. An item
    shorter than ``PASSAGE`` words must agree in that share of its own length, and is the run.
    """
    wide = REACH + PASSAGE
    a = np.frombuffer(b"".join(ours.to_pylist()), np.uint64).reshape(-1, wide)
    b = np.frombuffer(b"".join(theirs.to_pylist()), np.uint64).reshape(-1, wide)
    same = np.lib.stride_tricks.sliding_window_view((a == b) & (b != 0), PASSAGE, axis=1).sum(axis=2)
    length = np.lib.stride_tricks.sliding_window_view(b != 0, PASSAGE, axis=1).sum(axis=2).max(axis=1, initial=0)
    best = same.argmax(axis=1)
    matched = same[np.arange(len(same)), best]
    bad = matched < np.ceil(SHARE * length - 1e-9)
    first = np.where(length < PASSAGE, (b != 0).argmax(axis=1), best) - REACH
    columns = [pa.array(x.astype(np.int32), mask=bad) for x in (matched, first, first + length - 1)]
    return pa.StructArray.from_arrays(columns, ["matched", "first", "last"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a passage of a benchmark item: one row per document and item.

    A passage is 13 consecutive words, or a whole item of 8 to 12, at least 80 % of
    which agree in place; items of fewer words are too short to tell. ``first_word`` and
    ``last_word`` span all such passages in the document, ``matched`` is the number
    of equal words in the best one. A null text or id, on either side, matches nothing.
    """
    items = benchmark.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).alias("item_id"), F.explode(_seeds(F.col(item_text))).alias("s"))
    items = items.select("item_id", "s.seed", F.col("s.around").alias("theirs"))
    wanted = filter_bits(items.select("seed"))

    best_passage = F.arrow_udf(_best_passage, "matched int, first int, last int")
    hits = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.explode(_seeds(F.col(text), wanted)).alias("s"))
    hits = hits.select("doc_id", "s.seed", "s.at", F.col("s.around").alias("ours"))
    # Dealt out before the comparison, so that no task holds a Python worker for seeds and one for passages.
    pairs = hits.join(items, "seed").repartition("doc_id", "item_id").select(
        "doc_id", "item_id", "at", best_passage("ours", "theirs").alias("p"))
    return pairs.groupBy("doc_id", "item_id").agg(
        F.max("p.matched").alias("matched"), F.min(F.col("at") + F.col("p.first")).alias("first_word"),
        F.max(F.col("at") + F.col("p.last")).alias("last_word")).where(F.col("matched").isNotNull())


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return benchmark_overlaps(long_rows(spark).read.parquet(f"{root}/documents.parquet"),
                              spark.read.parquet(f"{root}/benchmark.parquet"))
