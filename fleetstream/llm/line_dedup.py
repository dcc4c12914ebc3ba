"""Removal of lines that many documents repeat, on levelled sorted runs of line hashes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.session import cut_lineage, long_rows

SPACES = b" \t\n\x0b\x0c\r"


def _line_keys(text: str | None, min_length: int) -> list[bytes | None]:
    """Per line its hash, or None where the line is too short to count.

    White space around a line and the case of A-Z make no difference.
    """
    keys: list[bytes | None] = []
    for line in (text or "").encode("utf-8").lower().split(b"\n"):
        key = line.strip(SPACES)
        long_enough = len(key) >= min_length and (key.isascii() or len(key.decode("utf-8")) >= min_length)
        keys.append(xxhash.xxh3_128_digest(key) if long_enough else None)
    return keys


class LineRuns:
    """How many documents hold each line, kept as levelled sorted runs.

    A run is a table of (key, n_docs, keeper), sorted by key: the hash of a line, the
    number of documents of some batches that hold it, and the largest id among
    them. A new batch becomes a run of level 0; ``fanout`` runs of a level are merged into
    one run of the next, so n batches leave about log(n) runs to read.
    """

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 4):
        self.spark = spark
        self.min_docs = min_docs
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def repeated(self) -> DataFrame | None:
        """Lines held by at least ``min_docs`` documents so far, with the largest id; None before the first batch."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("n_docs") >= self.min_docs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch of distinct (doc, key) rows whose documents have smaller ids than all before.

        Lines that are known to be repeated are anti-joined away: neither their
        standing nor their keeper can change any more.
        """
        known = self.repeated()
        fresh = lines if known is None else lines.join(known, "key", "left_anti")
        counts = fresh.groupBy("key").agg(F.count("doc").alias("n_docs"), F.max("doc").alias("keeper"))
        self._write(counts, 0)

    def _write(self, rows: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(cut_lineage(rows.sortWithinPartitions("key"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_length: int = 40, batches: int = 4,
                        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop lines of at least ``min_length`` characters that at least ``min_docs`` documents hold.

    Only the document with the largest id keeps them. Documents are taken in
    ``batches`` of falling ids, each compared with the runs of those before. ``text``
    becomes the lines that stay, joined by newlines; ``n_lines`` and ``n_dropped`` are
    added (or replaced) and tell how many lines there were and how many went.

    A null text is one empty line. Rows that share an id are one document. Rows
    without an id are never counted and keep all lines.
    """
    spark = docs.sparkSession

    @F.arrow_udf("array<binary>")
    def keys_of(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({k for k in _line_keys(x.as_py(), min_length) if k}) for x in texts],
                        pa.list_(pa.binary()))

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, dropped in batches:
            rows = []
            for value, gone in zip(texts, dropped):
                lines = (value.as_py() or "").split("\n")
                left = lines
                if gone.is_valid:
                    out = set(gone.as_py())
                    keys = _line_keys(value.as_py(), min_length)
                    left = [line for line, key in zip(lines, keys) if key not in out]
                rows.append(("\n".join(left), len(lines), len(lines) - len(left)))
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.int64())], ["text", "n_lines", "n_dropped"])

    ids = docs.select(F.col(doc_id).alias("doc"))
    cuts = ids.select(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = sum([F.when(F.col("doc") <= cut, 1).otherwise(0) for cut in sorted(set(cuts))], F.lit(0))
    held = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc"), F.explode(keys_of(text)).alias("key"))
    lines = cut_lineage(held.distinct().withColumn("batch", batch), "document-lines")
    runs = LineRuns(spark, min_docs)
    for i in range(len(set(cuts)) + 1):
        runs.add(lines.where(F.col("batch") == i).select("doc", "key"))
    gone = (lines.join(runs.repeated(), "key").where(F.col("doc") < F.col("keeper"))
            .groupBy("doc").agg(F.collect_list("key").alias("_gone")))

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*kept).alias("_row"), F.col(doc_id).alias("_doc"), F.col(text).alias("_text"))
    # In a generator, since a filter on what is left would otherwise have every text cut twice.
    left = rows.join(gone, F.col("_doc") == F.col("doc"), "left").select(
        "_row", F.explode(F.array(without("_text", "_gone"))).alias("_left"))
    columns = [F.col(f"_left.text").alias(text) if c == text else F.col(f"_row.`{c}`")
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return left.select(*columns, "_left.n_lines", "_left.n_dropped")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines, dropped lines and a digest of what is left of every document."""
    docs = long_rows(spark).read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
