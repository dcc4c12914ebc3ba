"""Ordered scans per key that stay parallel when one key holds most rows.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task, so
a single chatty unit (one stuck in traffic can send a third of all rows)
would serialise the whole job. Here every key is cut into time chunks: the
rows are partitioned by ``(key, chunk)``, each chunk is scanned locally, and
what a chunk needs from earlier chunks (the previous row, a running sum, a
running maximum, the last non-null value) comes from a small per-chunk
summary that is scanned per key and joined back. The summary has one row per
(key, chunk), so even the hottest key contributes only as many rows as it has
chunks.

Chunks must be monotone in the scan order within a key; a floor of the event
time is.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.session import scratch_path

CHUNK = "_chunk"


def chunk_of(ts_millis: Column, chunk_seconds: int) -> Column:
    """Chunk number of an event time given in epoch milliseconds."""
    return F.floor(ts_millis / F.lit(int(chunk_seconds) * 1000)).cast("long")


def partition_by_chunk(df: DataFrame, keys) -> DataFrame:
    """Hash-partition rows by (keys, chunk); every scan below reuses this layout."""
    return df.repartition(*keys, CHUNK)


def write_by_chunk(df: DataFrame, keys, name: str) -> DataFrame:
    """Write rows below the checkpoint root in buckets of (keys, chunk), and read them back.

    Scans and joins by (keys, chunk) of the result need no shuffle. Spark knows the buckets of
    tables alone, so the files are a table for as long as it takes to read its description.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    table = os.path.basename(path).replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, *keys, CHUNK).option("path", path).saveAsTable(table)
    written = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # forgets the name and leaves the files
    return written


def _local_window(keys, order):
    return Window.partitionBy(*keys, CHUNK).orderBy(*order)


def _chunk_window(keys):
    spec = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return spec.orderBy(CHUNK)


def with_neighbors(df: DataFrame, keys, order, prev_cols=(), next_cols=(),
                   prev_name: str = "_prev", next_name: str = "_next") -> DataFrame:
    """Add structs with columns of the previous and/or next row of the same key.

    Each is null at the key's first (last) row. One shuffle by (key, chunk)
    feeds both the local scan and the per-chunk summary, so the input is
    computed once.
    """
    df = partition_by_chunk(df, keys)
    w = _local_window(keys, order)
    order_key = F.struct(*[F.col(c) for c in order])
    local_cols, summary, carry = {}, [], []
    if prev_cols:
        packed = F.struct(*[F.col(c).alias(c) for c in prev_cols])
        local_cols[prev_name] = F.lag(packed).over(w)
        local_cols["_chunk_head"] = F.lag(F.lit(1)).over(w).isNull()
        summary.append(F.max_by(packed, order_key).alias("_tail"))
        carry.append(F.lag("_tail").over(_chunk_window(keys)).alias("_carry_prev"))
    if next_cols:
        packed = F.struct(*[F.col(c).alias(c) for c in next_cols])
        local_cols[next_name] = F.lead(packed).over(w)
        local_cols["_chunk_tail"] = F.lead(F.lit(1)).over(w).isNull()
        summary.append(F.min_by(packed, order_key).alias("_head"))
        carry.append(F.lead("_head").over(_chunk_window(keys)).alias("_carry_next"))
    local = df.withColumns(local_cols)
    carries = df.groupBy(*keys, CHUNK).agg(*summary).select(*keys, CHUNK, *carry)
    out = local.join(carries, [*keys, CHUNK], "left")
    finals = {}
    if prev_cols:
        finals[prev_name] = F.when(F.col("_chunk_head"), F.col("_carry_prev")).otherwise(F.col(prev_name))
    if next_cols:
        finals[next_name] = F.when(F.col("_chunk_tail"), F.col("_carry_next")).otherwise(F.col(next_name))
    return out.withColumns(finals).drop("_chunk_head", "_chunk_tail", "_carry_prev", "_carry_next")


def with_previous(df: DataFrame, keys, order, cols, name: str) -> DataFrame:
    """Add struct ``name`` with ``cols`` of the previous row of the same key, null for the first."""
    return with_neighbors(df, keys, order, prev_cols=cols, prev_name=name)


def with_next(df: DataFrame, keys, order, cols, name: str) -> DataFrame:
    """Add struct ``name`` with ``cols`` of the next row of the same key, null for the last."""
    return with_neighbors(df, keys, order, next_cols=cols, next_name=name)


def with_running(df: DataFrame, keys, order, specs) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``specs`` is a list of ``(name, kind, expr, inclusive)`` with ``kind`` one
    of ``sum``, ``max`` or ``last`` (the last non-null value). ``inclusive``
    says whether the current row counts.
    """
    df = partition_by_chunk(df, keys)
    w = _local_window(keys, order)
    order_key = F.struct(*[F.col(c) for c in order])
    local_cols, chunk_aggs, carry_cols, finals = {}, [], [], {}
    earlier = _chunk_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    for i, (name, kind, expr, inclusive) in enumerate(specs):
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        src = f"_src{i}"
        local_cols[src] = expr
        loc, agg, car = f"_loc{i}", f"_agg{i}", f"_car{i}"
        if kind == "sum":
            local_cols[loc] = F.sum(F.col(src)).over(frame)
            chunk_aggs.append(F.sum(F.col(src)).alias(agg))
            carry_cols.append(F.sum(F.col(agg)).over(earlier).alias(car))
            finals[name] = F.coalesce(F.col(car), F.lit(0)) + F.coalesce(F.col(loc), F.lit(0))
        elif kind == "max":
            local_cols[loc] = F.max(F.col(src)).over(frame)
            chunk_aggs.append(F.max(F.col(src)).alias(agg))
            carry_cols.append(F.max(F.col(agg)).over(earlier).alias(car))
            finals[name] = F.greatest(F.col(car), F.col(loc))
        elif kind == "last":
            local_cols[loc] = F.last(F.col(src), ignorenulls=True).over(frame)
            chunk_aggs.append(F.max_by(F.col(src), F.when(F.col(src).isNotNull(), order_key)).alias(agg))
            carry_cols.append(F.last(F.col(agg), ignorenulls=True).over(earlier).alias(car))
            finals[name] = F.coalesce(F.col(loc), F.col(car))
        else:
            raise ValueError(kind)
    srcs = {k: v for k, v in local_cols.items() if k.startswith("_src")}
    base = df.withColumns(srcs)
    local = base.withColumns({k: v for k, v in local_cols.items() if not k.startswith("_src")})
    carry = base.groupBy(*keys, CHUNK).agg(*chunk_aggs).select(*keys, CHUNK, *carry_cols)
    out = local.join(carry, [*keys, CHUNK], "left").withColumns(finals)
    helper = [c for c in out.columns if c.startswith(("_src", "_loc", "_car"))]
    return out.drop(*helper)
