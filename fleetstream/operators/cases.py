"""What happened around an incident or a garbage pileup: trips, hospitals, and calls that followed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.operators.asof import nearest_in_time
from fleetstream.operators.sequence import CHUNK, chunk_of, with_neighbors, with_running
from fleetstream.session import cut_lineage


def pileup_knock_on(pileups: DataFrame, calls: DataFrame) -> DataFrame:
    """Follow each pileup to the next sickness call of its building, and from there to the next death call.

    ``pileups`` are garbage deficits with the time ``ts`` of their request; ``calls`` are
    transfer offers. Only later calls count, the lowest seq first among calls at one time.
    """
    ts = F.unix_micros("ts")
    sick = calls.where(F.col("reason").isin("SICK", "SICK2")).select("building", "ts", "seq")
    dead = calls.where(F.col("reason") == "DEAD").select("building", "ts", "seq")
    chains = nearest_in_time(sick, dead, "building", ts, ts, "dead", F.col("seq"), later=True, equal=False)
    found = nearest_in_time(pileups.select("seq", "building", "kind", "ts"), chains, "building", ts, ts, "sick",
                            F.col("seq"), later=True, equal=False)
    return found.select("seq", "building", "kind", "ts", F.col("sick.seq").alias("sick_seq"),
                        F.col("sick.ts").alias("sick_ts"), F.col("sick.dead.seq").alias("dead_seq"),
                        F.col("sick.dead.ts").alias("dead_ts"))


def incident_case_history(incidents: DataFrame, trips: DataFrame, segments: DataFrame) -> DataFrame:
    """One timeline per incident: how many trips served it, and the first of them from start to hospital.

    A trip serves the incident of its patient for which a unit was last sent out before the
    trip began, so it never counts twice. An incident without a trip has 0 and nulls.
    """
    sent = incidents.where(F.col("enroute_time").isNotNull()).select(
        F.col("citizen_id").alias("patient"), F.unix_millis("enroute_time").alias("sent_ms"), "id", "time")
    served = nearest_in_time(trips.select("unit_id", "trip_id", "patient", "start_time", "end_time", "outcome"), sent,
                             "patient", F.unix_millis("start_time"), F.col("sent_ms"), "incident",
                             F.unix_micros("time"), chunk_us=86_400_000)
    first = F.min_by(F.struct("unit_id", "trip_id", "start_time", "end_time", "outcome"), F.struct("start_time", "unit_id"))
    cases = served.where("incident IS NOT NULL").groupBy(F.col("incident.id").alias("id")).agg(
        F.count("*").alias("trips"), first.alias("first")).select("id", "trips", "first.*")
    scenes = segments.where(F.col("state") == "WAIT").groupBy("unit_id", "trip_id").agg(F.min("time").alias("scene_time"))
    cases = cases.join(scenes, ["unit_id", "trip_id"], "left")
    return incidents.select("id", "citizen_id", "time", "enroute_time").join(cases, "id", "left").select(
        "id", "citizen_id", "time", "enroute_time", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), "unit_id",
        "trip_id", "start_time", "scene_time", "end_time", "outcome")


def _with_neighbours(versions: DataFrame, next_cols: list[str]) -> DataFrame:
    """Hospital versions with the one before and after of the same hospital, null where there is none."""
    chunked = cut_lineage(versions.withColumn(CHUNK, chunk_of(F.unix_millis("ts"), 30 * 86_400)), "hospital-versions")
    return with_neighbors(chunked, ["facility_id"], ["ts", "seq", "is_stale"], ["ambulances"], next_cols)


def open_spells(versions: DataFrame) -> DataFrame:
    """When each hospital was open, where, and with how many ambulances; ``until`` is null if it still is.

    A version lasts until the next one of the same hospital. Silent hospitals and those without
    ambulances are closed.
    """
    since, until = F.col("ts"), F.col("_next.ts")
    return _with_neighbours(versions, ["ts"]).where(
        ~F.col("is_stale") & (F.col("ambulances") > 0) & (until.isNull() | (until > since))).select(
        "facility_id", "ambulances", "x", "y", since.alias("since"), until.alias("until"))


def hospital_outages(versions: DataFrame) -> DataFrame:
    """Each time a hospital went silent: what was lost, and when it came back (null if it never did)."""
    seconds = (F.unix_micros("_next.ts") - F.unix_micros("ts")) / 1e6
    return _with_neighbours(versions, ["ts", "id"]).where("is_stale").select(
        "facility_id", F.col("ts").alias("silent_at"), F.col("id").alias("old_id"),
        F.col("_prev.ambulances").alias("ambulances_lost"), F.col("_next.ts").alias("returned_at"),
        F.col("_next.id").alias("new_id"), seconds.alias("seconds"))


def incident_nearest_hospital(incidents: DataFrame, versions: DataFrame) -> DataFrame:
    """The nearest hospital open when each incident was reported, and how many were open then.

    The map is cut into squares. An incident first meets the hospitals open on its day in its own
    square and those around it. A hospital found there that is nearer than a square is wide
    is the nearest of all; incidents without one go on to squares twice as wide.
    """
    spells = cut_lineage(open_spells(versions), "open-hospitals")
    asking = cut_lineage(incidents.select("id", "time", "x", "y"), "incident-places")

    changes = spells.select(F.explode(F.array(
        F.struct(F.unix_micros("since").alias("t"), F.lit(1).alias("change")),
        F.struct(F.unix_micros("until").alias("t"), F.lit(-1).alias("change")))).alias("c")).select("c.*").where("t IS NOT NULL")
    marks = asking.select("id", F.unix_micros("time").alias("t"), F.lit(0).alias("change")).unionByName(
        changes, allowMissingColumns=True).withColumn("asks", F.col("id").isNotNull())
    marks = cut_lineage(marks.withColumn(CHUNK, F.floor(F.col("t") / 86_400_000_000)), "hospital-changes")
    counts = with_running(marks, [], ["t", "asks"], [("open_hospitals", "sum", F.col("change"), True)]).where("asks").select(
        "id", F.col("open_hospitals").cast("long").alias("open_hospitals"))

    box = spells.select("x", "y").unionByName(asking.select("x", "y")).agg(
        (F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))).alias("size")).first()
    places = spells.select("facility_id").distinct().count()
    last_day = asking.agg(F.max(F.to_date("time"))).first()[0]
    found = asking.select("id", F.lit(None).cast("struct<d:double,facility_id:bigint,ambulances:int>").alias("best")).limit(0)
    if places and last_day is not None:
        days = F.sequence(F.to_date("since"), F.greatest(F.to_date("since"), F.least(F.to_date("until"), F.lit(last_day))))
        daily = cut_lineage(spells.withColumn("day", F.explode(days)), "open-hospitals-by-day")
        size = box["size"] or 1.0
        width = size / math.ceil(math.sqrt(places))
        left = asking
        while True:
            def square(c: str, width: float = width):
                return F.floor(F.col(c) / width)

            around = F.sequence(F.lit(-1), F.lit(1))
            cells = left.select("id", "time", F.col("x").alias("px"), F.col("y").alias("py"), F.to_date("time").alias("day"),
                                square("x").alias("sx"), square("y").alias("sy"), F.explode(around).alias("dx"))
            cells = cells.withColumn("dy", F.explode(around)).withColumn("sx", F.col("sx") + F.col("dx")).withColumn(
                "sy", F.col("sy") + F.col("dy"))
            near = cells.join(daily.withColumn("sx", square("x")).withColumn("sy", square("y")), ["day", "sx", "sy"]).where(
                (F.col("since") <= F.col("time")) & (F.col("until").isNull() | (F.col("time") < F.col("until"))))
            distance = F.sqrt((F.col("px") - F.col("x")) ** 2 + (F.col("py") - F.col("y")) ** 2)
            best = near.groupBy("id").agg(F.min(F.struct(distance.alias("d"), "facility_id", "ambulances")).alias("best"))
            if width < size:  # else the squares around hold the whole map
                best = best.where(F.col("best.d") < width)
            best = cut_lineage(best, "nearest-hospitals")
            found = found.unionByName(best)
            if width >= size:
                break
            left = cut_lineage(left.join(best, "id", "left_anti"), "incident-places")
            width *= 2
    return asking.select("id", "time").join(counts, "id").join(found, "id", "left").select(
        "id", "time", "open_hospitals", "best.facility_id", "best.ambulances", F.col("best.d").alias("distance"))
