"""Warnings from long series: waves of deaths, and messages that come too late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.operators.sequence import CHUNK, chunk_of, with_running
from fleetstream.session import cut_lineage


def death_waves(daily: DataFrame, baseline_days: int = 90, factor: float = 2.0) -> DataFrame:
    """Runs of days with more than ``factor`` times the mean deaths of the days right before each.

    ``daily`` has one row for every day of the series (day, deaths). Days with fewer than
    ``baseline_days`` days before them are never part of a wave.
    """
    number = F.datediff("day", F.lit("1970-01-01"))
    days = daily.select("day", "deaths", number.alias("n")).withColumn(CHUNK, F.floor(F.col("n") / 365))
    sums = with_running(cut_lineage(days, "daily-deaths"), [], ["n"], [("before", "sum", F.col("deaths"), False)])
    sums = cut_lineage(sums, "daily-death-sums")
    earlier = sums.select((F.col("n") + baseline_days).alias("n"), F.col("before").alias("_start"))
    recent = F.col("before") - F.col("_start")
    waves = sums.join(earlier, "n").withColumn("baseline", recent / baseline_days).where(
        F.col("deaths") * baseline_days > factor * recent)
    ranked = with_running(cut_lineage(waves, "wave-days"), [], ["n"], [("place", "sum", F.lit(1), True)])
    last = daily.agg(F.max("day").alias("last"))
    peak = F.max_by(F.struct("day", "deaths"), F.struct("deaths", -F.col("n")))
    # Days in a row keep the same distance to their place among all wave days.
    return ranked.groupBy((F.col("n") - F.col("place")).alias("run")).agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count("*").cast("int").alias("days"),
        F.sum("deaths").alias("deaths"), peak.alias("peak"), F.min_by("baseline", "n").alias("baseline")).join(last).select(
        "start_day", "end_day", "days", "deaths", F.col("peak.day").alias("peak_day"),
        F.col("peak.deaths").alias("peak_deaths"), "baseline", (F.col("end_day") == F.col("last")).alias("ongoing"))


def lateness(messages: DataFrame, delays_ms: list[int], tables: list[str]) -> DataFrame:
    """How many messages each table would lose as late under each delay, and its worst lateness.

    ``messages`` has (table_name, seq, arrived, ts). A message is as late as its event time is behind the
    newest one that arrived before it. Every table has a row per delay, also without messages.
    """
    order = messages.withColumn("event_us", F.unix_micros("ts")).withColumn(
        CHUNK, chunk_of(F.unix_millis("arrived"), 3600))
    seen = with_running(cut_lineage(order.drop("ts"), "arrivals"), ["table_name"], ["arrived", "seq"],
                        [("newest", "max", F.col("event_us"), False)])
    late = F.greatest(F.col("newest") - F.col("event_us"), F.lit(0))
    counts = seen.withColumn("late_us", F.coalesce(late, F.lit(0))).groupBy("table_name").agg(
        F.count("*").alias("messages"), (F.max("late_us") / 1e6).alias("worst_s"),
        F.array(*[F.struct(F.lit(d).cast("long").alias("delay_ms"), F.count_if(F.col("late_us") > d * 1000).alias("late"))
                  for d in delays_ms]).alias("delays"))
    names = messages.sparkSession.createDataFrame([(t,) for t in tables], "table_name string")
    none = F.array(*[F.struct(F.lit(d).cast("long").alias("delay_ms"), F.lit(0).cast("long").alias("late")) for d in delays_ms])
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("messages", F.lit(0)).alias("messages"), "worst_s",
        F.explode(F.coalesce("delays", none)).alias("d")).select("table_name", "d.delay_ms", "messages", "d.late", "worst_s")
