"""Per-unit reading histories: newest readings, speed profiles, trails and headings.

Top-n per unit is written as ``row_number() <= n`` so Spark inserts a
window group limit and ranks partially before the shuffle; a unit with
millions of readings ships only its n newest rows from each partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions.columns import json_object
from fleetstream.functions.names import RETURNING_STATES


def _newest_first(key: str = "unit_id", time_col: str = "time"):
    return Window.partitionBy(key).orderBy(F.col(time_col).desc(), F.col("seq").desc())


def responding_unit_readings(tracked: DataFrame, latest: DataFrame, states=("EMERGENCY",)) -> DataFrame:
    """Tracked readings of units whose newest segment state is in ``states``, earlier trips included."""
    units = latest.filter(F.col("state").isin(*states)).select("unit_id")
    return tracked.join(units, "unit_id", "left_semi").select("seq", "time", "unit_id", "speed", "x", "y")


def newest_readings_per_unit(tracked: DataFrame, n: int = 500) -> DataFrame:
    """Each unit's newest ``n`` tracked readings, rank 1 newest (time desc, seq desc)."""
    ranked = tracked.withColumn("rank", F.row_number().over(_newest_first()))
    return ranked.filter(F.col("rank") <= n).select("unit_id", "rank", "seq", "time", "speed", "x", "y")


def speed_profile(tracked: DataFrame, latest: DataFrame, n: int = 500, states=("EMERGENCY",)) -> DataFrame:
    """Hourly mean speed of responding units over their newest ``n`` readings."""
    units = latest.filter(F.col("state").isin(*states)).select("unit_id")
    newest = newest_readings_per_unit(tracked.join(units, "unit_id", "left_semi"), n)
    return (newest.withColumn("hour", F.date_trunc("hour", "time"))
            .groupBy("unit_id", "hour")
            .agg(F.avg("speed").alias("mean_speed"), F.count(F.lit(1)).alias("readings")))


def position_trails(tracked: DataFrame, latest: DataFrame, stride: int = 100, depth: int = 500) -> DataFrame:
    """Every ``stride``-th of the newest ``depth`` positions of each active unit, with its state."""
    active = latest.filter("active").select("unit_id", "state")
    ranked = (tracked.join(active.select("unit_id"), "unit_id", "left_semi")
              .withColumn("rank", F.row_number().over(_newest_first())))
    kept = ranked.filter((F.col("rank") <= depth) & (((F.col("rank") - 1) % stride) == 0))
    return kept.join(active, "unit_id").select("unit_id", "rank", "time", "x", "y", "state")


def position_matrix(trails: DataFrame) -> DataFrame:
    """Mean trail position per (time, unit): the long form of a time-by-unit pivot."""
    return trails.groupBy("time", "unit_id").agg(F.avg("x").alias("x"), F.avg("y").alias("y"))


def unit_headings(trails: DataFrame, stride: int = 100) -> DataFrame:
    """Last trail point and screen heading ``-atan2(dy, dx) mod 2*pi`` from the previous trail point."""
    head = F.max(F.when(F.col("rank") == 1, F.struct("time", "x", "y")))
    back = F.max(F.when(F.col("rank") == stride + 1, F.struct("x", "y")))
    agg = trails.groupBy("unit_id").agg(head.alias("h"), back.alias("b"))
    dx = F.col("h.x") - F.col("b.x")
    dy = F.col("h.y") - F.col("b.y")
    heading = F.pmod(-F.atan2(dy, dx), F.lit(2 * math.pi)) + F.lit(0.0)
    moved = F.col("b").isNotNull() & ~((dx == 0) & (dy == 0))
    return agg.select("unit_id", F.col("h.time").alias("time"), F.col("h.x").alias("x"),
                      F.col("h.y").alias("y"), F.when(moved, heading).alias("heading"))


def latest_unit_snapshot(raw: DataFrame) -> DataFrame:
    """Newest message per integer unit key with a JSON-object body, as a relay forwards it."""
    key_ok = F.col("msg_key").rlike(r"^-?[0-9]+\z") & F.col("msg_key").try_cast("long").isNotNull()
    body_ok = json_object(F.col("msg_value")).isNotNull()
    valid = raw.filter(key_ok & body_ok).select(F.col("msg_key").cast("long").alias("unit_id"),
                                                "msg_offset", "msg_value")
    latest = F.max_by(F.struct("msg_offset", "msg_value"), F.col("msg_offset"))
    return valid.groupBy("unit_id").agg(latest.alias("l")).select("unit_id", "l.msg_offset", "l.msg_value")


def live_trails(readings: DataFrame, n: int = 10) -> DataFrame:
    """Each unit's last ``n`` positions after its last returned-and-arriving reading."""
    returned = F.col("state").isin(*RETURNING_STATES) & F.col("arriving")
    order = F.struct(F.unix_micros("ts").alias("t"), F.col("seq").alias("s"))
    cut = readings.groupBy("unit_id").agg(F.max(F.when(returned, order)).alias("_cut"))
    live = (readings.join(cut, "unit_id", "left")
            .filter(F.col("_cut").isNull() | (order > F.col("_cut"))))
    w = Window.partitionBy("unit_id").orderBy(F.col("ts").desc(), F.col("seq").desc())
    return (live.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("unit_id", "rank", "ts", "x", "z"))


def active_units_daily(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: approximate distinct reporting units (HyperLogLog++) and exact readings."""
    return (readings.groupBy(F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("unit_id", rsd).alias("units"),
                 F.count(F.lit(1)).alias("readings")))


def unit_speed_summary(readings: DataFrame) -> DataFrame:
    """Per unit and state: readings, mean and maximum speed."""
    return readings.groupBy("unit_id", "state").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("mean_speed"),
        F.max("speed").alias("max_speed"))
