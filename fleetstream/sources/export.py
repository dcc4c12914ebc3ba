"""Tables exported in a fixed reading order over many files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.session import cut_lineage


def write_in_order(rows: DataFrame, path: str, order: list[Column], place: str = "place") -> None:
    """Write rows so that files read in name order, top to bottom, give ``order``; ``place`` counts from 1.

    Rows are sorted by ranges. Each range numbers its own rows and starts where the ranges
    before it end, so only one count per range is gathered.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = cut_lineage(ranges.withColumn("_number", F.monotonically_increasing_id()), "sorted-rows")
    part, row = F.shiftright("_number", 33), F.col("_number").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    placed = numbered.withColumn("_part", part).join(starts, "_part").withColumn(place, F.col("_start") + row + 1)
    (placed.drop("_part", "_number", "_start").repartitionByRange(place).sortWithinPartitions(place)
     .write.mode("overwrite").parquet(path))
