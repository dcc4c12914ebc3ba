"""Incident tables and the response-time metrics built on them.

Durations are carried as integer microseconds and summed as ``decimal(38,0)``
so sums do not depend on row order; seconds are produced by one division at
the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INCIDENT_COLUMNS = ["id", "time", "enroute_time", "citizen_id", "building_id", "priority",
                    "in_ambulance", "x", "y"]
RESPONSE_STATES = ["WAIT", "RETURN_FULL", "RETURN_EMPTY"]
_US = 1_000_000


def incident_current(versions: DataFrame) -> DataFrame:
    """Latest arrival per incident id wins, nulls included (versions share their time)."""
    latest = F.max_by(F.struct(*[F.col(c) for c in INCIDENT_COLUMNS[1:]]), F.col("seq"))
    return versions.groupBy("id").agg(latest.alias("v")).select("id", *[f"v.{c}" for c in INCIDENT_COLUMNS[1:]])


def _micros_between(later, earlier):
    return F.unix_micros(later) - F.unix_micros(earlier)


def incident_segment_pairs(incidents: DataFrame, segments: DataFrame) -> DataFrame:
    """Each transported incident with every segment of the same patient, or alone.

    A segment matches when its patient is the incident's citizen, which is the
    same as its trip id ending in ``-<citizen>``. There is no time bound.
    Adds ``dispatch_us``/``segment_us`` next to the second columns.
    """
    inc = incidents.filter(F.col("in_ambulance")).select(
        F.col("id").alias("incident_id"), "citizen_id", "time", "enroute_time")
    seg = segments.select(F.col("patient").alias("_patient"), "unit_id", "seq", "ord", "trip_id",
                          "state", F.col("time").alias("_seg_time"))
    joined = inc.join(seg, inc["citizen_id"] == seg["_patient"], "left")
    dispatch = _micros_between(F.col("enroute_time"), F.col("time"))
    segment = _micros_between(F.col("_seg_time"), F.col("enroute_time"))
    return joined.select(
        "incident_id", "citizen_id", "unit_id", "seq", "ord", "trip_id", "state",
        (dispatch / F.lit(float(_US))).alias("dispatch_s"),
        (segment / F.lit(float(_US))).alias("segment_s"),
        dispatch.alias("dispatch_us"), segment.alias("segment_us"),
        F.to_date("time").alias("incident_day"))


def incident_durations(incidents: DataFrame, segments: DataFrame) -> DataFrame:
    """Sums over the rows of :func:`incident_segment_pairs`, per incident and segment state.

    Segments are counted and their times summed per patient and state before the join, so an
    incident meets at most one row per state. Columns: incident_day, state (null without a
    segment), dispatch_sum_us, segment_sum_us, state_count.
    """
    whole = "decimal(38,0)"
    inc = incidents.filter(F.col("in_ambulance")).select("citizen_id", "time", "enroute_time")
    seg = segments.groupBy(F.col("patient").alias("_patient"), "state").agg(
        F.count(F.lit(1)).alias("state_count"), F.sum(F.unix_micros("time").cast(whole)).alias("_times"))
    joined = inc.join(seg, inc["citizen_id"] == seg["_patient"], "left")
    pairs = F.coalesce("state_count", F.lit(1)).cast("decimal(19,0)")
    enroute = F.unix_micros("enroute_time").cast("decimal(19,0)")
    dispatch = _micros_between(F.col("enroute_time"), F.col("time")).cast("decimal(19,0)")
    return joined.select(
        F.to_date("time").alias("incident_day"), "state", (pairs * dispatch).cast(whole).alias("dispatch_sum_us"),
        (F.col("_times") - pairs * enroute).cast(whole).alias("segment_sum_us"),
        F.coalesce("state_count", F.lit(0)).alias("state_count"))


def _sums(durations: DataFrame, keys) -> DataFrame:
    return durations.groupBy(*keys).agg(*[
        F.sum(c).alias(c) for c in ("dispatch_sum_us", "segment_sum_us", "state_count")])


def duration_sums(durations: DataFrame) -> DataFrame:
    """Per segment state: summed dispatch and segment seconds and the segment count."""
    return _sums(durations, ["state"]).select(
        "state", (F.col("dispatch_sum_us").cast("double") / _US).alias("dispatch_sum_s"),
        (F.col("segment_sum_us").cast("double") / _US).alias("segment_sum_s"), "state_count")


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double")) / F.lit(float(_US))


def _metrics(sums: DataFrame, keys) -> DataFrame:
    in_response = F.col("state").isin(*RESPONSE_STATES)
    is_trip = F.col("state") == "DESTROYED"
    agg = sums.groupBy(*keys).agg(
        F.sum("dispatch_sum_us").alias("d_num"), F.sum("state_count").alias("d_den"),
        F.sum(F.when(in_response, F.col("segment_sum_us"))).alias("r_num"),
        F.sum(F.when(in_response, F.col("state_count"))).alias("r_den"),
        F.sum(F.when(is_trip, F.col("segment_sum_us"))).alias("t_num"),
        F.sum(F.when(is_trip, F.col("state_count"))).alias("t_den"))
    out = agg.select(*keys,
                     _ratio(F.col("d_num"), F.col("d_den")).alias("dispatch_s"),
                     _ratio(F.col("r_num"), F.col("r_den")).alias("response_s"),
                     _ratio(F.col("t_num"), F.col("t_den")).alias("trip_s"))
    return out.withColumn("transport_s", F.col("trip_s") - F.col("response_s"))


def response_times(durations: DataFrame) -> DataFrame:
    """Mean dispatch, response, trip and transport seconds, weighted by segment rows."""
    return _metrics(_sums(durations, ["state"]), [])


def daily_response_times(durations: DataFrame) -> DataFrame:
    """The four means per UTC day of the incident's report time."""
    return (_metrics(_sums(durations, ["incident_day", "state"]), ["incident_day"])
            .withColumnRenamed("incident_day", "day"))


def response_time_percentiles(incidents: DataFrame, probabilities=(0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of dispatch delay (seconds) of transported incidents, with exact n."""
    delay = (_micros_between(F.col("enroute_time"), F.col("time")) / F.lit(float(_US)))
    values = incidents.filter(F.col("in_ambulance") & F.col("enroute_time").isNotNull()).select(delay.alias("d"))
    ps = [float(p) for p in probabilities]
    agg = values.agg(F.percentile_approx("d", ps, accuracy).alias("q"), F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"),
                         F.coalesce(F.col("q"), F.array_repeat(F.lit(None).cast("double"), len(ps))).alias("value"))
    return agg.select(F.explode(pairs).alias("z"), "n").select(
        F.col("z.p").alias("p"), F.col("z.value").alias("value"), "n")
