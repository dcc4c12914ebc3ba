"""Groups of documents linked by the Jaccard similarity of their word shingles.

Distinct shingle sets are dealt to families by min-hashes, and inside a family a
signature tree finds the sets that overlap enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.components import components
from fleetstream.llm.id_filter import filter_bits, may_hold
from fleetstream.llm.words import mix, shingles, word_hasher
from fleetstream.session import cut_lineage, long_rows

#: Two sets share a bucket if DEPTH min-hashes agree in one of BANDS bands. At a similarity of
#: 0.8 they miss all buckets with a probability of (1 - 0.8^4)^36, which is 6e-9.
BANDS = 36
DEPTH = 4
#: Bits of a signature, children of a tree node, and shingles that one task takes in, about.
BITS = 2048
FAN = 8
FAMILY_SHINGLES = 4_000_000


def _buckets(text: Column) -> Column:
    """Size and digest of the shingle set of a text, and the keys of its buckets."""

    @F.arrow_udf("n long, digest binary, buckets array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = word_hasher()
        factors = mix(np.arange(1, BANDS * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
        band = mix(np.arange(BANDS, dtype=np.uint64))
        for batch in batches:
            sizes, digests, keys = [], [], []
            for value in batch:
                found = shingles(hashes(value.as_py()))
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                if len(found):
                    low = np.full(BANDS * DEPTH, np.iinfo(np.uint64).max, np.uint64)
                    for start in range(0, len(found), 256):
                        np.minimum(low, (found[start:start + 256, None] * factors).min(axis=0), out=low)
                    key = band.copy()
                    for part in low.reshape(DEPTH, BANDS):
                        key = mix(key ^ part)
                    keys.append(key)
            offsets = np.cumsum([0, *[BANDS * (n > 0) for n in sizes]], dtype=np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(flat))],
                ["n", "digest", "buckets"])

    return sketch(text)


class SignatureTree:
    """Tree over shingle sets whose nodes hold a joined bitmap and a range of sizes.

    A set sets one bit per shingle; a node holds the OR of the bitmaps below it, the
    smallest and largest size, and the most shingles that any set has beyond its
    bits. Two sets below a pair of nodes share at most the common bits plus that surplus.
    """

    def __init__(self, sets: list[np.ndarray], percent: int = 80):
        self.percent = percent
        # Similar sets mostly share their lowest hash, so they end up side by side.
        self.order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
        self.sets = [sets[i] for i in self.order]
        bits = np.zeros((len(sets), BITS), bool)
        for row, found in zip(bits, self.sets):
            row[found & np.uint64(BITS - 1)] = True
        size = np.array([len(s) for s in self.sets])
        bitmap = np.packbits(bits, axis=1).view(np.uint64)
        self.levels = [(bitmap, size, size, size - np.bitwise_count(bitmap).sum(axis=1))]
        while len(self.levels[-1][0]) > 1:
            bitmap, low, high, surplus = self.levels[-1]
            starts = np.arange(0, len(bitmap), FAN)
            self.levels.append((np.bitwise_or.reduceat(bitmap, starts), np.minimum.reduceat(low, starts),
                                np.maximum.reduceat(high, starts), np.maximum.reduceat(surplus, starts)))
        self.parent = list(range(len(sets)))
        self.joined = [np.zeros(len(level[0]), bool) for level in self.levels]
        self.joined[0][:] = True

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def _one_group(self, level: int, node: int) -> int | None:
        """The root of all sets below a node if they are linked already."""
        first = self.root(node * FAN**level)
        if not self.joined[level][node]:
            below = range(node * FAN, min((node + 1) * FAN, len(self.joined[level - 1])))
            if any(self._one_group(level - 1, c) != first for c in below):
                return None
            self.joined[level][node] = True
        return first

    def _close(self, level: int, a: range, b: range) -> np.ndarray:
        """Which pairs of nodes may hold two sets that overlap enough."""
        bitmap, low, high, surplus = (x[a.start:a.stop] for x in self.levels[level])
        bitmap_b, low_b, high_b, surplus_b = (x[b.start:b.stop] for x in self.levels[level])
        common = np.bitwise_count(bitmap[:, None] & bitmap_b).sum(axis=2, dtype=np.int64)
        most = np.minimum(common + np.minimum(surplus[:, None], surplus_b), np.minimum(high[:, None], high_b))
        # An overlap o of sets of sizes x and y suffices if 100 o >= percent (x + y - o).
        return (100 + self.percent) * most >= self.percent * (low[:, None] + low_b)

    def link(self) -> list[int]:
        """Walk the tree against itself; return for each set the number of one set of its group.

        Pairs of nodes whose sets can't overlap enough are left out, and so are those whose sets
        are in one group already, since more links would not change it.
        """
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, i, j = stack.pop()
            group = self._one_group(level, i)
            if group is not None and group == self._one_group(level, j):
                continue
            if level == 0:
                a, b = self.sets[i], self.sets[j]
                both = len(a) + len(b) - len(np.union1d(a, b))
                if 100 * both >= self.percent * (len(a) + len(b) - both):
                    self.parent[self.root(i)] = self.root(j)
                continue
            below = len(self.levels[level - 1][0])
            a, b = (range(n * FAN, min((n + 1) * FAN, below)) for n in (i, j))
            near = [(level - 1, a[x], b[y]) for x, y in np.argwhere(self._close(level - 1, a, b)).tolist() if a[x] <= b[y]]
            # Neighbours are linked first, which spares most of the other pairs in a large group.
            stack += sorted(near, key=lambda pair: pair[1] - pair[2])
        groups = [0] * len(self.sets)
        for place, i in enumerate(self.order):
            groups[i] = self.order[self.root(place)]
        return groups


def _linked(percent: int):
    def link(table: pa.Table) -> pa.Table:
        hashes = word_hasher()
        sets = [shingles(hashes(x.as_py())) for x in table["text"]]
        used = np.array([len(s) > 0 for s in sets])
        nodes = table["node"].to_numpy()[used]
        groups = SignatureTree([s for s in sets if len(s)], percent).link()
        return pa.table({"node": nodes, "other": nodes[groups]})

    return link


def similar_groups(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of the shingle set of every document and the smallest id that links lead to.

    Shingles are runs of five words, white space and the case of A-Z aside; a text of fewer
    words is one shingle. Two documents are linked when their common shingles are at least
    ``percent`` (80 or more) per cent of all in either. Returns one row per row of ``docs``: the id,
    ``n_shingles`` and ``component_id``. A null text or one without words is linked with nothing; rows
    that share an id are one document; rows without an id get no component.

    Equal sets are one node from the start. Sets that share a bucket form a family, and
    large families are dealt to blocks of which every two meet, so a task holds about
    ``2 * FAMILY_SHINGLES`` shingles.
    """
    if percent < 80:
        raise ValueError("buckets are laid out for a similarity of 80 per cent or more")
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    sketches = cut_lineage(rows.select("doc", _buckets(F.col("text")).alias("s")).select("doc", "s.*"), "sketches")
    known = sketches.where(F.col("doc").isNotNull() & (F.col("n") > 0))
    sets = cut_lineage(known.groupBy("digest").agg(F.min("doc").alias("node"), F.first("n").alias("n"),
                                                   F.first("buckets").alias("buckets")), "sets")

    held = sets.select("node", F.explode("buckets").alias("bucket"))
    shared = held.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    family = components(held.join(shared, "bucket").select("node", "first"))
    family = cut_lineage(family.unionByName(family.select(F.col("root").alias("node"), "root").distinct())
                         .join(sets.select("node", "n"), "node"), "families")
    blocks = family.groupBy("root").agg(F.ceil(F.sum("n") / FAMILY_SHINGLES).cast("int").alias("blocks"))
    dealt = family.join(blocks, "root").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("own")) | (F.col("blocks") == 1))
    dealt = dealt.select("node", "root", "own", F.explode(others).alias("other"))
    dealt = dealt.select("node", "root", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    # Most documents are in no family; the filter keeps their texts out of the shuffle.
    wanted = may_hold(filter_bits(family.select(F.xxhash64("node"))), F.xxhash64("doc"))
    met = rows.where(wanted).join(dealt, F.col("doc") == F.col("node")).groupBy("root", "a", "b").applyInArrow(
        _linked(percent), "node long, other long")
    linked = components(met)

    named = sets.select("digest", "node").join(linked, "node", "left").select(
        F.col("digest").alias("of"), F.coalesce("root", "node").alias("component"))
    return sketches.join(named, F.col("digest") == F.col("of"), "left").select(
        F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: the smallest id that each is linked with, over any number of links."""
    return similar_groups(long_rows(spark).read.parquet(f"{root}/documents.parquet"))
