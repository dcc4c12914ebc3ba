"""Ambulance fleet analyses: ingest, staleness, trips, response times, availability, trails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.operators import cases as CS
from fleetstream.operators import fleet as FL
from fleetstream.operators import lifecycle as LC
from fleetstream.operators import response as RS
from fleetstream.operators import tracks as TR
from fleetstream.operators import trips as TP
from fleetstream.session import scratch_path
from fleetstream.sources import ingest as IN
from fleetstream.sources.publish import publish_readings, write_messages
from fleetstream.sources.tables import current_rows, keep_ingested, merge_by_batch
from fleetstream.sources.topics import read_topic


# --- inputs -----------------------------------------------------------------

def unit_input(spark: SparkSession, root: str, dedupe: bool = True) -> IN.Ingested:
    return IN.ingest_unit_readings(read_topic(spark, root, "unit_feed"), dedupe=dedupe)


def readings(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    return unit_input(spark, root, dedupe).accepted


def heartbeats(spark: SparkSession, root: str) -> DataFrame:
    return IN.ingest_heartbeats(read_topic(spark, root, "clock_feed")).accepted


def facility_readings(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    return IN.ingest_facility_readings(read_topic(spark, root, "facility_feed"), dedupe=dedupe).accepted


def incident_versions(spark: SparkSession, root: str) -> DataFrame:
    return IN.ingest_incident_messages(read_topic(spark, root, "incident_feed")).accepted


def trip_frame(spark: SparkSession, root: str) -> DataFrame:
    """Readings with their lifetime and trip bookkeeping (repeated deliveries dropped once)."""
    return LC.track_trips(readings(spark, root, dedupe=False).drop("source", "target"), heartbeats(spark, root))


def segments(spark: SparkSession, root: str) -> DataFrame:
    return LC.trip_segments(readings(spark, root, dedupe=False), heartbeats(spark, root))


def tracked(spark: SparkSession, root: str) -> DataFrame:
    return LC.tracked_of(trip_frame(spark, root))


def changes(spark: SparkSession, root: str) -> DataFrame:
    return LC.facility_changes(facility_readings(spark, root, dedupe=False), heartbeats(spark, root))


# --- ingest -----------------------------------------------------------------

def ingest_unit_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed ambulance readings, written by date; bad messages go to a quarantine table."""
    return keep_ingested(unit_input(spark, root), scratch_path(spark, "unit-readings"))


def ingest_facility_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed hospital readings, written by date; bad messages go to a quarantine table."""
    found = IN.ingest_facility_readings(read_topic(spark, root, "facility_feed"))
    return keep_ingested(found, scratch_path(spark, "facility-readings"))


def ingest_incident_messages(spark: SparkSession, root: str) -> DataFrame:
    """Incident versions with their entity id, written by date; bad messages go to a quarantine table."""
    found = IN.ingest_incident_messages(read_topic(spark, root, "incident_feed"))
    return keep_ingested(found, scratch_path(spark, "incident-versions"), date_col="time")


def ingest_heartbeats(spark: SparkSession, root: str) -> DataFrame:
    """Clock heartbeats with the staleness timeout each sets."""
    return heartbeats(spark, root)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages per table and reason across every topic's ingest."""
    readers = [("unit_feed", IN.ingest_unit_readings), ("facility_feed", IN.ingest_facility_readings),
               ("incident_feed", IN.ingest_incident_messages), ("clock_feed", IN.ingest_heartbeats),
               ("city_feed", IN.ingest_city_metrics), ("transfer_feed", IN.ingest_transfers),
               ("vehicle_feed", IN.ingest_vehicles)]
    rejects = None
    for table, reader in readers:
        r = reader(read_topic(spark, root, table)).rejects.select("table_name", "reason")
        rejects = r if rejects is None else rejects.unionByName(r)
    return rejects.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rejected"))


def publish_readings_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Accepted readings re-published as keyed JSON ambulance messages."""
    return write_messages(publish_readings(readings(spark, root)), scratch_path(spark, "unit-messages"))


# --- staleness and trips ----------------------------------------------------

def stale_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """One tombstone each time a unit goes silent, judged at heartbeats."""
    return LC.stale_tombstones(readings(spark, root, dedupe=False), heartbeats(spark, root))


def trip_segments(spark: SparkSession, root: str) -> DataFrame:
    """Trip segments: starts, state changes and endings per unit."""
    return segments(spark, root)


def tracked_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that belong to a trip, stamped with the lifetime's first kept reading time."""
    return tracked(spark, root)


def trip_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip with its outcome."""
    return TP.trip_outcomes(segments(spark, root))


def trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trip outcomes with readings, mean speed and path length."""
    frame = trip_frame(spark, root)
    return TP.trip_summary(frame, LC.segments_of(frame))


def unit_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Each unit lifetime between tombstones."""
    return TP.unit_lifetimes(trip_frame(spark, root))


def unit_state_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds per unit and state, from each segment to the unit's next."""
    return TP.unit_state_time(segments(spark, root))


def daily_trip_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Trips started per day by outcome."""
    return TP.daily_trip_outcomes(TP.trip_outcomes(segments(spark, root)))


# --- hospitals and incidents ------------------------------------------------

def facility_changes(spark: SparkSession, root: str) -> DataFrame:
    """Hospital versions: first seen, changed, and zeroed when silent."""
    return changes(spark, root)


def facility_current(spark: SparkSession, root: str) -> DataFrame:
    """Hospital table after merging all versions by id; the last one wins."""
    table = scratch_path(spark, "hospital")
    merge_by_batch(changes(spark, root), table, 0, "id", ["ts", "seq", "is_stale"])
    return current_rows(spark, table, "id string, x double, y double, ambulances int")


def hospital_capacity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Ambulances per hospital at the end of each reporting day."""
    return FL.hospital_capacity_daily(changes(spark, root))


def fleet_size(spark: SparkSession, root: str) -> DataFrame:
    """Total ambulances over the current hospital table."""
    return FL.fleet_size(FL.facility_current(changes(spark, root)))


def hospital_outage_spells(spark: SparkSession, root: str) -> DataFrame:
    """Outages of hospitals, from the tombstone that marks their silence to their return."""
    return CS.hospital_outages(changes(spark, root))


def incident_current(spark: SparkSession, root: str) -> DataFrame:
    """Incident table after merging all versions by id; the latest arrival wins."""
    table = scratch_path(spark, "incident")
    versions = incident_versions(spark, root)
    merge_by_batch(versions, table, 0, "id", ["seq"])
    return current_rows(spark, table, versions.drop("seq").schema)


def _durations(spark: SparkSession, root: str) -> DataFrame:
    return RS.incident_durations(RS.incident_current(incident_versions(spark, root)), segments(spark, root))


def incident_segment_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Transported incidents with every segment of the same patient."""
    incidents = RS.incident_current(incident_versions(spark, root))
    return RS.incident_segment_pairs(incidents, segments(spark, root)).drop("dispatch_us", "segment_us", "incident_day")


def duration_sums(spark: SparkSession, root: str) -> DataFrame:
    """Dispatch and segment duration sums per segment state."""
    return RS.duration_sums(_durations(spark, root))


def response_times(spark: SparkSession, root: str) -> DataFrame:
    """Mean dispatch, response, trip and transport seconds."""
    return RS.response_times(_durations(spark, root))


def daily_response_times(spark: SparkSession, root: str) -> DataFrame:
    """The four response means per incident day."""
    return RS.daily_response_times(_durations(spark, root))


def incident_case_history(spark: SparkSession, root: str) -> DataFrame:
    """Each incident with the trips that served it and the timeline of the first."""
    segs = segments(spark, root)
    return CS.incident_case_history(RS.incident_current(incident_versions(spark, root)), TP.trip_outcomes(segs), segs)


def incident_nearest_hospital(spark: SparkSession, root: str) -> DataFrame:
    """The nearest hospital that was open when each incident was reported."""
    return CS.incident_nearest_hospital(RS.incident_current(incident_versions(spark, root)), changes(spark, root))


def response_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate dispatch-delay quantiles of current transported incidents."""
    return RS.response_time_percentiles(RS.incident_current(incident_versions(spark, root)))


# --- unit states and availability -------------------------------------------

def latest_unit_state(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's newest segment state."""
    return FL.latest_unit_state(segments(spark, root))


def unit_day_closing_state(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's last state on each day it has segments."""
    return FL.unit_day_closing_state(segments(spark, root))


def state_as_of_days(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's state as of the end of every segment day."""
    return FL.state_as_of_days(segments(spark, root))


def daily_state_grid(spark: SparkSession, root: str) -> DataFrame:
    """Units per day and state, densified over six states."""
    return FL.daily_state_grid(segments(spark, root))


def fleet_availability(spark: SparkSession, root: str) -> DataFrame:
    """Assigned and available units per day against today's fleet total."""
    grid = FL.daily_state_grid(segments(spark, root))
    return FL.fleet_availability(grid, fleet_size(spark, root))


def current_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Headline state counts and availability on the latest day."""
    grid = FL.daily_state_grid(segments(spark, root)).cache()
    size = fleet_size(spark, root)
    return FL.current_indicators(grid, FL.fleet_availability(grid, size), size)


# --- trails and speeds ------------------------------------------------------

def _tracked_and_latest(spark: SparkSession, root: str):
    frame = trip_frame(spark, root)
    return LC.tracked_of(frame), FL.latest_unit_state(LC.segments_of(frame))


def responding_unit_readings(spark: SparkSession, root: str) -> DataFrame:
    """Tracked readings of units currently in EMERGENCY."""
    t, latest = _tracked_and_latest(spark, root)
    return TR.responding_unit_readings(t, latest)


def newest_readings_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """Each unit's newest 500 tracked readings."""
    return TR.newest_readings_per_unit(tracked(spark, root))


def speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean speed of responding units over their newest 500 readings."""
    t, latest = _tracked_and_latest(spark, root)
    return TR.speed_profile(t, latest)


def position_trails(spark: SparkSession, root: str) -> DataFrame:
    """Every hundredth of the newest 500 positions of active units."""
    t, latest = _tracked_and_latest(spark, root)
    return TR.position_trails(t, latest)


def position_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Mean trail position per time and unit."""
    return TR.position_matrix(position_trails(spark, root))


def unit_headings(spark: SparkSession, root: str) -> DataFrame:
    """Last trail position and heading of active units."""
    return TR.unit_headings(position_trails(spark, root))


def latest_unit_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest valid message per unit key."""
    return TR.latest_unit_snapshot(read_topic(spark, root, "unit_feed"))


def live_trails(spark: SparkSession, root: str) -> DataFrame:
    """Last ten positions of each unit since it last returned."""
    return TR.live_trails(readings(spark, root))


def active_units_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct units reporting per day."""
    return TR.active_units_daily(readings(spark, root))


def unit_speed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Reading count and speed statistics per unit and state."""
    return TR.unit_speed_summary(readings(spark, root))
