"""Unit states over time and fleet availability.

The daily grid follows units from their first segment onward in their
end-of-day state. Instead of joining every unit to every later day, it
emits +1 for a unit's new closing state and -1 for the state it leaves on
the days those change, and takes a running sum per state over the days that
have segments; the work grows with segments, not units times days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions.names import ASSIGNED_STATES, GRID_STATES, TERMINAL_STATES

_SEG_ORDER = ["time", "seq", "ord"]


def _seg_order():
    return F.struct(*[F.col(c) for c in _SEG_ORDER])


def latest_unit_state(segments: DataFrame) -> DataFrame:
    """Newest segment per unit by (time, seq, ord) and whether the unit is still active."""
    latest = F.max_by(F.struct("state", "time", "trip_id"), _seg_order())
    return (segments.groupBy("unit_id").agg(latest.alias("l"))
            .select("unit_id", "l.state", "l.time", "l.trip_id",
                    (~F.col("l.state").isin(*TERMINAL_STATES)).alias("active")))


def unit_day_closing_state(segments: DataFrame) -> DataFrame:
    """Each unit's last segment state on each UTC day it has segments, and the day's count."""
    return (segments.withColumn("day", F.to_date("time"))
            .groupBy("unit_id", "day")
            .agg(F.max_by("state", _seg_order()).alias("state"), F.count(F.lit(1)).alias("segments")))


def segment_days(segments: DataFrame) -> DataFrame:
    return segments.select(F.to_date("time").alias("day")).distinct()


def state_as_of_days(segments: DataFrame) -> DataFrame:
    """For each day with segments, each unit's closing state on its latest day up to then."""
    closing = unit_day_closing_state(segments)
    days = segment_days(segments)
    last_day = days.agg(F.max("day")).first()[0]
    if last_day is None:
        return closing.select("day", "unit_id", "state", F.col("day").alias("as_of")).limit(0)
    by_unit = Window.partitionBy("unit_id").orderBy("day")
    ranges = closing.withColumn(
        "_until", F.coalesce(F.date_sub(F.lead("day").over(by_unit), 1), F.lit(last_day)))
    spread = ranges.select("unit_id", "state", F.col("day").alias("as_of"),
                           F.explode(F.sequence("day", "_until")).alias("day"))
    return spread.join(days, "day", "left_semi").select("day", "unit_id", "state", "as_of")


def daily_state_grid(segments: DataFrame) -> DataFrame:
    """Units per segment day and grid state, zero-filled over the six grid states."""
    closing = unit_day_closing_state(segments)
    by_unit = Window.partitionBy("unit_id").orderBy("day")
    closing = closing.withColumn("_prev", F.lag("state").over(by_unit))
    deltas = closing.select("day", F.explode(F.array(
        F.struct(F.col("state").alias("state"), F.lit(1).alias("d")),
        F.struct(F.col("_prev").alias("state"), F.lit(-1).alias("d")))).alias("c")).select("day", "c.*")
    deltas = (deltas.filter(F.col("state").isin(*GRID_STATES))
              .groupBy("day", "state").agg(F.sum("d").alias("d")))
    grid = segment_days(segments).withColumn("state", F.explode(F.array(*[F.lit(s) for s in GRID_STATES])))
    dense = grid.join(deltas, ["day", "state"], "left")
    running = Window.partitionBy("state").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select("day", "state", F.sum(F.coalesce("d", F.lit(0))).over(running).cast("long").alias("units"))


def facility_current(changes: DataFrame) -> DataFrame:
    """Current hospital table: per id the version latest by (ts, seq, live before stale)."""
    latest = F.max_by(F.struct("x", "y", "ambulances"), F.struct("ts", "seq", "is_stale"))
    return changes.groupBy("id").agg(latest.alias("v")).select("id", "v.x", "v.y", "v.ambulances")


def hospital_capacity_daily(changes: DataFrame) -> DataFrame:
    """Ambulances per hospital at the end of each day it emitted a version, and the day's versions."""
    latest = F.max_by(F.struct("ambulances", "id"), F.struct("ts", "seq", "is_stale"))
    return (changes.withColumn("day", F.to_date("ts")).groupBy("facility_id", "day")
            .agg(latest.alias("v"), F.count(F.lit(1)).alias("changes"))
            .select("facility_id", "day", "v.id", "v.ambulances", "changes"))


def fleet_size(current: DataFrame) -> DataFrame:
    """Total ambulances over the current hospital table; null when it is empty."""
    return current.agg(F.sum(F.col("ambulances").cast("long")).alias("total"))


def fleet_availability(grid: DataFrame, size: DataFrame) -> DataFrame:
    """Per grid day: assigned units, and availability against today's fleet total."""
    total = size.first()["total"]
    total_col = F.lit(total).cast("long")
    assigned = (grid.groupBy("day")
                .agg(F.sum(F.when(F.col("state").isin(*ASSIGNED_STATES), F.col("units")).otherwise(0))
                     .cast("long").alias("assigned")))
    available = total_col - F.col("assigned")
    return assigned.select(
        "day", "assigned", total_col.alias("total"), available.alias("available"),
        F.try_divide(available.cast("double") * 100.0, total_col.cast("double")).alias("percent"))


INDICATORS = [("responding", "EMERGENCY"), ("treating", "WAIT"), ("transporting", "RETURN_FULL"),
              ("returning", "RETURN_EMPTY")]


def current_indicators(grid: DataFrame, availability: DataFrame, size: DataFrame) -> DataFrame:
    """Headline numbers on the latest grid day, one row per metric (null value when unknown)."""
    last_day = grid.agg(F.max("day")).first()[0]
    total = size.first()["total"]
    day = F.lit(last_day).cast("date")
    counts = grid.filter(F.col("day") == day).agg(*[
        F.sum(F.when(F.col("state") == s, F.col("units"))).cast("double").alias(m) for m, s in INDICATORS])
    avail = availability.filter(F.col("day") == day).agg(
        F.max("assigned").cast("double").alias("assigned"),
        F.max("available").cast("double").alias("available"),
        F.max("percent").alias("percent"))

    def rows(df, names):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in names])).alias("r"))

    total_row = counts.select(F.explode(F.array(F.struct(
        F.lit("total").alias("metric"), F.lit(total).cast("double").alias("value")))).alias("r"))
    parts = rows(counts, [m for m, _ in INDICATORS]).unionByName(
        rows(avail, ["assigned", "available", "percent"])).unionByName(total_row)
    return parts.select("r.metric", day.alias("day"), "r.value")
