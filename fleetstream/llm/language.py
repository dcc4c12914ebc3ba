"""Language identification by prediction by partial matching on bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.session import long_rows

#: Longest context, in bytes.
ORDER = 3
#: Documents of each language that the model is learned from, at most.
LEARNED_DOCS = 500
#: Parts of each language in which documents to learn from are chosen side by side.
CHOICE_PARTS = 64
#: A context is kept in the tree if it was seen this often in the learned texts.
MIN_SEEN = 8


def _gram_counts(texts: pa.Array) -> pa.Array:
    """Per text the counts of its runs of ORDER + 1 bytes, packed into numbers; zeros stand before the text."""
    offsets, grams, counts = [0], [], []
    for text in texts:
        gram, n = np.unique(_packed(text.as_py()), return_counts=True)
        grams.append(gram)
        counts.append(n)
        offsets.append(offsets[-1] + len(gram))
    rows = pa.StructArray.from_arrays([pa.array(np.concatenate(grams).astype(np.int64)),
                                       pa.array(np.concatenate(counts).astype(np.int64))], ["gram", "n"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)


def _packed(text: str | None) -> np.ndarray:
    data = np.frombuffer(b"\0" * ORDER + (text or "").encode("utf-8"), np.uint8).astype(np.uint32)
    size = len(data) - ORDER
    total = np.zeros(size, np.uint32)
    for i in range(ORDER + 1):
        total = total << np.uint32(8) | data[i:i + size]
    return total


class ContextTrees:
    """One byte context tree per language with frozen counts, laid out as tables.

    A byte that a context has seen costs its share; any other byte costs the escape of
    the context plus what it costs in the context shortened by one byte; below the empty
    context all bytes are equally likely. ``node`` leads from the last three bytes to
    the longest context in any tree, and ``bits`` holds, for this context, each next
    byte and each language, the length of its code.
    """

    def __init__(self, languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.languages = languages
        data = [(gram >> 8 * i & 255) for i in range(ORDER, -1, -1)]
        seen = np.unique(np.concatenate(data))
        # Bytes never seen in learning share the last symbol.
        self.symbol = np.full(256, len(seen), np.int64)
        self.symbol[seen] = np.arange(len(seen))
        size, width = len(seen) + 1, len(languages)
        data = [self.symbol[d] for d in data]

        shape = (size, width)
        share = np.full(shape, 1 / size)
        tables = [share[None]]
        last_node = np.zeros(1, np.int64)  # node of each context of the order before
        for order in range(ORDER + 1):
            context = np.zeros(len(gram), np.int64)
            for d in data[ORDER - order:ORDER]:
                context = context * size + d
            total = np.bincount(context, n, size**order)
            kept = np.flatnonzero(total >= MIN_SEEN)
            row = np.full(size**order, -1)
            row[kept] = np.arange(len(kept))
            counts = np.zeros((len(kept), *shape))
            use = row[context] >= 0
            np.add.at(counts, (row[context[use]], data[ORDER][use], lang[use]), n[use])
            shorter = last_node[kept % size**(order - 1)] if order else np.zeros(len(kept), np.int64)
            below = np.concatenate(tables)[shorter]
            kinds = (counts > 0).sum(axis=1, keepdims=True)
            weight = counts.sum(axis=1, keepdims=True) + kinds
            escape = np.divide(kinds, weight, out=np.ones_like(weight), where=weight > 0)
            table = np.where(counts > 0, counts / np.maximum(weight, 1), escape * below)
            first = sum(map(len, tables))
            node = last_node[np.arange(size**order) % size**(order - 1)] if order else np.zeros(1, np.int64)
            node[kept] = first + np.arange(len(kept))
            tables.append(table)
            last_node = node
        self.node = last_node.astype(np.int32)
        self.bits = -np.log2(np.concatenate(tables)).astype(np.float32)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that the whole text takes in each language."""
        data = self.symbol[np.frombuffer(b"\0" * ORDER + text.encode("utf-8"), np.uint8)]
        size, total = len(data) - ORDER, np.zeros(len(self.languages))
        width = self.bits.shape[1]
        table = self.bits.reshape(-1, len(self.languages))
        for start in range(0, size, 1 << 16):
            stop = min(size, start + (1 << 16))
            context = data[start:stop]
            for i in range(1, ORDER):
                context = context * width + data[start + i:stop + i]
            total += table[self.node[context] * np.int64(width) + data[start + ORDER:stop + ORDER]].sum(axis=0, dtype=float)
        return total


def learn(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
          per_language: int = LEARNED_DOCS) -> ContextTrees | None:
    """Learn context trees from at most ``per_language`` documents of each language.

    Those are taken by a hash of their id. Rows without text or language teach
    nothing; None if no row is left. The driver receives byte-run counts of this
    bounded sample, no texts.
    """
    gram_counts = F.arrow_udf(_gram_counts, "array<struct<gram:long,n:long>>")
    known = docs.where(F.col(text).isNotNull() & (F.col(text) != "") & F.col(lang).isNotNull())
    chosen = known.select(F.col(doc_id).alias("_doc"), F.col(lang).alias("_lang"), F.xxhash64(doc_id).alias("_hash"))
    # One language may have most documents: first the lowest hashes of each part of it, then the lowest of those.
    for part in (["_lang", F.pmod("_hash", F.lit(CHOICE_PARTS))], ["_lang"]):
        order = Window.partitionBy(*part).orderBy("_hash", "_doc")
        chosen = chosen.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_language)
    chosen = chosen.select("_doc", "_lang").distinct()
    texts = known.select(F.col(doc_id).alias("_doc"), F.col(lang).alias("_lang"), F.col(text).alias("_text"))
    counts = (texts.join(F.broadcast(chosen), ["_doc", "_lang"], "left_semi")  # per_language rows of each language
              .select("_lang", F.explode(gram_counts("_text")).alias("g"))
              .groupBy("_lang", "g.gram").agg(F.sum("g.n").alias("n")).toArrow())
    if not counts.num_rows:
        return None
    languages = sorted(set(counts["_lang"].to_pylist()))
    number = {name: i for i, name in enumerate(languages)}
    return ContextTrees(languages, np.array([number[x] for x in counts["_lang"].to_pylist()]),
                        counts["gram"].to_numpy(), counts["n"].to_numpy())


def identify(text: Column, trees: ContextTrees | None) -> Column:
    """Language of a whole text and how sure it is: a struct of ``lang`` and ``score``.

    The language whose tree gives the shortest code wins; ties go to the first by name.
    ``score`` is its share of the likelihood of all languages. A text that is null or has
    no letter gets ``und`` and 0, and so does every text if nothing was learned.
    """
    shared = SparkSession.active().sparkContext.broadcast(trees)  # as large as the frozen trees

    @F.arrow_udf("lang string, score double")
    def shortest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for value in batch:
                best, score = "und", 0.0
                if value.is_valid and model is not None:
                    bits = model.code_lengths(value.as_py())
                    best = model.languages[int(bits.argmin())]
                    score = float(1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum())
                names.append(best)
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    return shortest(F.when(text.rlike(r"\p{L}"), text))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of them, chosen by id, is held out from learning."""
    docs = long_rows(spark).read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    trees = learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
