"""Text quality: a kernel classifier on statistics of the whole text, learned from labels."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.session import cut_lineage, long_rows

#: Random features that stand for the kernel, and the width of the kernel in standard deviations.
FEATURES = 128
WIDTH = 8.0
#: Penalty on the weights, in rows.
RIDGE = 1.0
#: Steps of the score at which calibration counts labels.
STEPS = 1000

_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\r\v\f", b"\n",
          b".,;:?'\"", b"!", b"-_/\\", b"()[]{}<>", b"#$%&*+=@^`~", b"|", bytes(range(128, 256))]
_KIND_OF = np.full(256, len(_KINDS))
for _i, _kind in enumerate(_KINDS):
    _KIND_OF[list(_kind)] = _i
_SENTENCE_END = re.compile(rb"[.!?]+(?=\s|$)")


def _text_statistics(text: str | None) -> list[float]:
    data = (text or "").encode("utf-8")
    size = max(len(data), 1)
    kinds = np.bincount(_KIND_OF[np.frombuffer(data, np.uint8)], minlength=len(_KINDS) + 1) / size
    words = data.split()
    often = Counter(words)
    lengths = np.fromiter(map(len, often), np.int64, len(often))
    counts = np.fromiter(often.values(), np.int64, len(often))
    total = max(len(words), 1)
    mean = float(lengths @ counts) / total
    lines = data.split(b"\n")
    return [
        *np.sqrt(kinds), np.log1p(len(data)), mean, np.sqrt(max(float(lengths**2 @ counts) / total - mean**2, 0)),
        float(counts @ (lengths <= 3)) / total,             # short words
        np.log1p(len(often)) / np.log1p(total),             # variety of words
        np.sqrt(float((counts.astype(float)**2).sum())) / total,  # weight of the most frequent words
        1 - len(set(lines)) / len(lines),                   # repeated lines
        np.log1p(total / len(lines)), np.log1p(total / (1 + len(_SENTENCE_END.findall(data)))),
    ]


def text_statistics(text: Column) -> Column:
    """Statistics of a whole text: kinds of characters, words, their variety, lines and sentences."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array([_text_statistics(x.as_py()) for x in texts], pa.list_(pa.float64()))

    return statistics(text)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class QualityModel:
    """Standardised statistics, random cosine features, ridge weights and a rising calibration curve."""
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    inverse: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate a Gaussian kernel, and a constant."""
        rng = np.random.default_rng(7)
        directions = rng.normal(size=(len(self.centre), FEATURES)) / WIDTH
        shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        # Far outliers count as ten standard deviations.
        scaled = np.clip((stats - self.centre) / self.spread, -10, 10)
        waves = np.cos(scaled @ directions + shifts) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Share of label 1 to expect, from 0 to 1."""
        return np.interp(self.features(stats) @ self.weights, *self.curve)


def _rising(place: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to the shares good / n: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for x, g, c in zip(place, good, n):
        pools.append([x * c, g, c])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    x, g, c = np.array(pools).T
    return x / c, g / c


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Inverse of a positive definite matrix, column by column.

    numpy's own routine starts threads, which were seen to hang in a process that drives Spark.
    """
    out = matrix.copy()
    for k in range(len(out)):
        column, row = out[:, k].copy(), out[k] / out[k, k]
        out -= column[:, None] * row
        out[k], out[:, k] = row, -column / column[k]
        out[k, k] = 1 / column[k]
    return out


def fit_quality(labelled: DataFrame, stats: str = "stats", label: str = "label") -> QualityModel | None:
    """Learn from all rows with statistics and a label of 0 or 1; None without such rows.

    Ridge weights come from normal equations that are summed by partition. Calibration then counts
    labels over scores in steps of a thousandth; each row is scored there as if it had not been
    learned from. The driver receives sums of fixed size, never rows.
    """
    rows = labelled.where(F.col(label).isin(0, 1) & F.col(stats).isNotNull()).select(
        F.col(stats).alias("stats"), F.col(label).cast("double").alias("label"))
    size = len(_text_statistics(None))
    sums = rows.agg(F.count("*").alias("n"), *[f(F.col("stats")[i]).alias(f"{f.__name__}{i}")
                                               for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    if not sums["n"]:
        return None
    spread = np.array([sums[f"stddev_pop{i}"] for i in range(size)])
    model = QualityModel(np.array([sums[f"avg{i}"] for i in range(size)]), np.where(spread > 1e-9, spread, 1.0))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(_matrix(batch["stats"]))
            total += z.T @ np.column_stack([z, batch["label"].to_numpy()])
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = rows.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    cells = cells.toArrow().sort_by("cell")  # a fixed number of sums
    equations = cells["value"].to_numpy().reshape(FEATURES + 1, FEATURES + 2)
    penalty = np.diag([RIDGE] * FEATURES + [1e-6])
    model.inverse = _inverse(equations[:, :-1] + penalty)
    model.weights = (model.inverse * equations[:, -1]).sum(axis=1)

    def unseen_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z, y = model.features(_matrix(batch["stats"])), batch["label"].to_numpy()
            own = np.minimum(np.einsum("ij,jk,ik->i", z, model.inverse, z), 0.99)
            score = (z @ model.weights - own * y) / (1 - own)
            yield pa.record_batch({"step": np.rint(np.clip(score, -1, 2) * STEPS).astype(np.int64), "label": y})

    counted = (rows.mapInArrow(unseen_scores, "step long, label double").groupBy("step")
               .agg(F.sum("label").alias("good"), F.count("*").alias("n")).toArrow().sort_by("step"))
    model.curve = _rising(*(counted[c].to_numpy().astype(float) for c in ("step", "good", "n")))
    model.curve = model.curve[0] / STEPS, model.curve[1]
    return model


def quality_score(stats: Column, model: QualityModel | None) -> Column:
    """Probability of label 1 for statistics of a text; 0.5 for all if nothing was learned."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # of fixed size

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        if shared.value is None or not len(column):
            return pa.array(np.full(len(column), 0.5))
        return pa.array(shared.value.score(_matrix(column)))

    return score(stats)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of them, chosen by id, is held out from learning."""
    docs = long_rows(spark).read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    stats = cut_lineage(docs.select("doc_id", held_out.alias("held_out"), text_statistics(F.col("text")).alias("stats")),
                        "text-statistics")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(stats.where("NOT held_out").join(labels, "doc_id"))
    scored = stats.select("doc_id", "held_out", quality_score(F.col("stats"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
