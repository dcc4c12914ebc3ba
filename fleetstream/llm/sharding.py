"""Weighted placement of rows on a tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A tree maps names to subtrees; its leaves are pairs of shard number and weight.
Tree = dict[str, "Tree | tuple[int, float]"]

#: Rows of a shard are numbered in this many chunks, so no task numbers a whole shard.
CHUNKS = 4096


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equally weighted shards, numbered from 0."""
    return {f"region-{r}": {f"rack-{k}": {f"shard-{s}": ((r * racks + k) * shards + s, 1.0) for s in range(shards)}
                            for k in range(racks)} for r in range(regions)}


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    No weight within the old regions changes, so rows move only into the new shard.
    """
    return {**tree, f"region-of-{shard}": {"rack-0": {"shard-0": (shard, weight)}}}


def _weight(node: Tree | tuple[int, float]) -> float:
    return node[1] if isinstance(node, tuple) else sum(map(_weight, node.values()))


def place(key: Column, tree: Tree, path: str = "") -> Column:
    """Shard of a key: descend the tree, at each level into the winner of a weighted hash draw.

    Every child draws from a hash of the key and its own path, scaled by the weight
    below it; the lowest draw wins. A child wins in proportion to its weight, and
    when weights change, keys move only into children that grew or out of those
    that shrank. A null key is a key like any other.
    """
    children = list(tree.items())

    def draw(name: str, node: Tree | tuple[int, float]) -> Column:
        # The top 53 bits as a number between 0 and 1, neither included.
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)
        return -F.log((bits + F.lit(0.5)) * F.lit(2.0**-53)) / F.lit(float(_weight(node)))

    def below(name: str, node: Tree | tuple[int, float]) -> Column:
        return F.lit(node[0]) if isinstance(node, tuple) else place(key, node, f"{path}/{name}")

    if len(children) == 1:
        return below(*children[0])
    draws = F.array(*[F.struct(draw(*child).alias("draw"), F.lit(i).alias("child"))
                      for i, child in enumerate(children)])
    winner = F.array_min(draws)["child"]
    return F.element_at(F.array(*[below(*child) for child in children]), winner + 1)


def number_within(df: DataFrame, group: str, by: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without a gap, in column ``slot``.

    Rows are dealt to chunks by a hash of ``by`` and numbered within their chunk;
    each chunk starts where those before it end. Rows that agree in all of ``by`` and
    in the group are interchangeable. There are ``CHUNKS`` counts for each group.
    """
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(*by), F.lit(CHUNKS)))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_chunk").count()
              .select(group, "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_chunk").orderBy(*by)
    return (dealt.withColumn("_row", F.row_number().over(within)).join(starts, [group, "_chunk"])
            .withColumn(slot, F.col("_start") + F.col("_row") - 1).drop("_chunk", "_row", "_start"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard 0 to 15 of every document, its place there, and its shard after adding a seventeenth."""
    tree = even_tree(regions=2, racks=2, shards=4)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), place(F.col("doc_id"), tree).alias("shard"),
        place(F.col("doc_id"), with_new_region(tree, 16)).alias("grown_shard"))
    return number_within(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
