"""Exact top-k search by inner product with cover trees over queries and data."""

from __future__ import annotations

from dataclasses import dataclass, field
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors per block, about. A task holds one block of queries, one of data and their distances.
BLOCK = 2048
#: A node with fewer vectors isn't split.
LEAF = 32


@dataclass
class CoverNode:
    """Vectors within ``radius`` of the vector ``center``; all are row numbers of the block."""

    center: int
    radius: float
    rows: np.ndarray
    children: list[CoverNode] = field(default_factory=list)


def cover_tree(vectors: np.ndarray) -> CoverNode:
    """Cover tree of a block of vectors.

    The children of a node stand more than half its radius apart and cover its vectors
    within that half; the first has the same center. A node that would fall apart into
    mostly single vectors stays a leaf, since its parts could not be ruled out together.
    """
    squares = (vectors**2).sum(axis=1)
    distance = np.sqrt(np.maximum(squares[:, None] + squares - 2 * vectors @ vectors.T, 0))
    root = CoverNode(0, float(distance[0].max()), np.arange(len(vectors)))
    open_nodes = [root]
    while open_nodes:
        node = open_nodes.pop()
        if len(node.rows) <= LEAF or node.radius == 0:
            continue
        rest, center, parts = node.rows, node.center, []
        while len(rest) and len(parts) <= len(node.rows) // 4:
            near = distance[center, rest] <= node.radius / 2
            parts.append((center, rest[near]))
            rest = rest[~near]
            center = rest[0] if len(rest) else center
        if not len(rest):
            node.children = [CoverNode(c, float(distance[c, rows].max()), rows) for c, rows in parts]
            open_nodes += node.children
    return root


def _search_large(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The same as ``search_block`` where scores are too large for floating point: whole numbers of any size.

    Scores that don't fit into 64 bits are ranked as they are and given as the nearest number that does.
    """
    whole = [[int(x) for x in row] for row in data]
    limit, found = np.iinfo(np.int64), []
    for query_id, query in zip(query_ids.tolist(), queries):
        query = [int(x) for x in query]
        scores = sorted((-sum(map(mul, query, row)), i) for i, row in zip(ids.tolist(), whole) if i != query_id)
        found += [(query_id, i, min(max(-score, limit.min), limit.max)) for score, i in scores[:k]]
    columns = np.array(found, np.int64).reshape(-1, 3).T
    return columns[0], columns[1], columns[2], len(queries) * len(data)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Top ``k`` of one block of data for each query: query ids, ids, scores, and how many scores were computed.

    Both sides are walked together. A pair of nodes is left out when no inner product
    between them can reach the worst k-th score of the queries in the node: it is at most
    the product of the centers plus what the two radii can add. Equal scores go to the
    smaller id; a query never finds its own id.
    """
    order = np.argsort(ids, kind="stable")
    ids, data = ids[order], data[order]
    places = 1 << int(len(ids)).bit_length()
    if np.abs(queries).max() * np.abs(data).max() * data.shape[1] * places >= 2**53:
        return _search_large(query_ids, queries, ids, data, k)
    # One number ranks by score, then by id; rows are in the order of their ids.
    none = np.iinfo(np.int64).min
    best = np.full((len(queries), k), none)
    query_norm, data_norm = np.linalg.norm(queries, axis=1), np.linalg.norm(data, axis=1)
    computed = 0
    stack = [(cover_tree(queries), cover_tree(data))]
    while stack:
        q, d = stack.pop()
        worst = best[q.rows].min()
        reach = (queries[q.center] @ data[d.center] + q.radius * data_norm[d.center]
                 + d.radius * query_norm[q.center] + q.radius * d.radius)
        if worst > none and np.floor(reach + 1e-6) < -(-worst // places):
            continue
        if q.children and (not d.children or q.radius >= d.radius):
            stack += [(child, d) for child in q.children]
        elif d.children:
            near = sorted(d.children, key=lambda c: queries[q.center] @ data[c.center] + c.radius * query_norm[q.center])
            stack += [(q, child) for child in near]
        else:
            score = (queries[q.rows] @ data[d.rows].T).astype(np.int64)
            computed += score.size
            rank = score * places - d.rows
            rank[query_ids[q.rows][:, None] == ids[d.rows]] = none
            rank = np.concatenate([best[q.rows], rank], axis=1)
            best[q.rows] = ~np.partition(~rank, k - 1, axis=1)[:, :k]  # ~ turns the order round
    row, column = np.nonzero(best > none)
    rank = best[row, column]
    score = -(-rank // places)
    return query_ids[row], ids[score * places - rank], score, computed


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 20, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` holds whole numbers in array column ``vector``; ``is_query`` is a condition that
    picks the queries. Rows are dealt to blocks of about ``BLOCK`` by a hash of their
    id, every block of queries meets every block of data once, and the best of each
    meeting are ranked. Rows with a null id or vector take no part; neither do those
    whose vector has another length than the query's.
    """
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
        F.expr(is_query).alias("asks"))
    n_rows, n_queries = rows.select(F.count("*"), F.count_if("asks")).first()
    blocks, groups = -(-n_rows // BLOCK) or 1, -(-n_queries // BLOCK) or 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = rows.where("asks").select("id", "vector", F.lit(True).alias("asks"), deal(groups).alias("q")).select(
        "*", everywhere(blocks).alias("d"))
    held = rows.select("id", "vector", F.lit(False).alias("asks"), deal(blocks).alias("d")).select(
        "id", "vector", "asks", everywhere(groups).alias("q"), "d")

    def meet(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["id"].to_numpy()
        column = table["vector"].combine_chunks()
        lengths = np.diff(column.offsets.to_numpy())
        values = column.flatten().to_numpy(zero_copy_only=False)
        found = []
        for length in np.unique(lengths[asks]):
            same = lengths == length
            matrix = values[np.repeat(same, lengths)].reshape(-1, length)
            a = asks[same]
            if length and a.any() and not a.all():
                found.append(search_block(ids[same][a], matrix[a], ids[same][~a], matrix[~a], k)[:3])
        columns = [np.concatenate([np.zeros(0, np.int64), *[f[i] for f in found]]) for i in range(3)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    met = asked.unionByName(held).groupBy("q", "d").applyInArrow(meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the highest inner product.

    Components are rounded down to 64ths, so scores are whole numbers. Vectors that hold a
    null or a number that isn't finite are left out.
    """
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    return top_inner_products(rows.where(finite).select("vec_id", whole.alias("embedding")), "vec_id % 20 = 0")
