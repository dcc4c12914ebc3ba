"""As-of joins: for each row, the nearest earlier or later row of another table with the same key.

Both tables are put in one order and scanned in chunks of time, so a key that has
most of the rows is spread over many tasks, and no pair of rows is ever formed but the one wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.operators.sequence import CHUNK, with_running
from fleetstream.session import cut_lineage

_DAY_US = 86_400 * 1_000_000


def nearest_in_time(rows: DataFrame, others: DataFrame, key: str, time: Column, other_time: Column, name: str,
                    tie: Column | None = None, later: bool = False, equal: bool = True,
                    chunk_us: int = _DAY_US) -> DataFrame:
    """Add struct ``name``: the row of ``others`` with the same ``key`` that is nearest before (or after) each row.

    Times are whole numbers such as microseconds. ``equal`` says whether the same time counts. Of
    others at one time the last by ``tie`` is taken when looking back, the first when looking ahead.
    A null key or time matches nothing; every row stays, with null where nothing matches.
    """
    sign = F.lit(-1 if later else 1)
    tie = F.lit(0) if tie is None else tie
    found = others.where(F.col(key).isNotNull() & other_time.isNotNull()).select(
        F.col(key).alias("_key"), (sign * other_time).alias("_t"), F.lit(0 if equal else 2).alias("_side"),
        (sign * tie).cast("long").alias("_tie"), F.struct(*others.columns).alias("_other"))
    asking = rows.select(F.when(time.isNotNull(), F.col(key)).alias("_key"), F.coalesce(sign * time, F.lit(0)).alias("_t"),
                         F.lit(1).alias("_side"), F.lit(0).cast("long").alias("_tie"), F.struct(*rows.columns).alias("_row"))
    both = asking.unionByName(found, allowMissingColumns=True).withColumn(CHUNK, F.floor(F.col("_t") / chunk_us))
    scanned = with_running(cut_lineage(both, "rows-in-time"), ["_key"], ["_t", "_side", "_tie"],
                           [("_nearest", "last", F.col("_other"), True)])
    return scanned.where(F.col("_row").isNotNull()).select(
        "_row.*", F.when(F.col("_key").isNotNull(), F.col("_nearest")).alias(name))
