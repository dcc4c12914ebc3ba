"""Batch jobs that write tables: the four fleet tables and the spectrum table.

Each job writes below an output folder it is given and returns one row per
written table with its row count, read back from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.operators import fleet as FL
from fleetstream.operators import lifecycle as LC
from fleetstream.operators import response as RS
from fleetstream.operators import services as SV
from fleetstream.operators import spectral as SP
from fleetstream.operators import tracks as TR
from fleetstream.operators.alerts import lateness
from fleetstream.plans import city as CITY
from fleetstream.plans import fleet as FLEET
from fleetstream.sources import ingest as IN
from fleetstream.sources.export import write_in_order
from fleetstream.sources.tables import append_by_batch, current_rows, merge_by_batch, read_batches
from fleetstream.session import scratch_path
from fleetstream.sources.topics import read_topic

#: Appended tables, and tables that hold the current row of each id.
APPENDED = {
    "ambulance_trip_segment": "time timestamp, trip_id string, ambulance_id bigint, state string, patient bigint, "
                              "seq bigint, ord int",
    "ambulance_data": "time timestamp, ambulance_id bigint, speed double, x double, y double, seq bigint, "
                      "track_time timestamp",
}
CURRENT = {
    "hospital": "id string, x double, y double, ambulances int",
    "incident": "id string, time timestamp, enroute_time timestamp, citizen_id bigint, building_id bigint, "
                "priority int, in_ambulance boolean, x double, y double",
}
FLEET_TABLES = [*APPENDED, *CURRENT]


def fleet_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One of the four fleet tables below ``out``; empty if nothing was written."""
    read, schema = (read_batches, APPENDED[name]) if name in APPENDED else (current_rows, CURRENT[name])
    return read(spark, os.path.join(out, name), schema)


def run_fleet_tables(spark: SparkSession, root: str, out: str, batch_id: int = 0) -> DataFrame:
    """Ingest the four fleet topics, track units and hospitals, and write the four tables.

    Rejected messages of every topic go to ``quarantine``. Segments and
    readings are appended by batch and event date; hospitals and incidents
    are merged by id. Rerunning a batch id leaves
    every table unchanged.
    """
    units = IN.ingest_unit_readings(read_topic(spark, root, "unit_feed"), dedupe=False).parsed_once()
    clock = IN.ingest_heartbeats(read_topic(spark, root, "clock_feed")).parsed_once()
    facilities = IN.ingest_facility_readings(read_topic(spark, root, "facility_feed"), dedupe=False).parsed_once()
    incidents = IN.ingest_incident_messages(read_topic(spark, root, "incident_feed")).parsed_once()
    quarantine = (units.rejects.unionByName(clock.rejects).unionByName(facilities.rejects)
                  .unionByName(incidents.rejects).dropDuplicates(["table_name", "seq"]))
    append_by_batch(quarantine, os.path.join(out, "quarantine"), batch_id, None)

    beats = clock.accepted
    frame = LC.track_trips(units.accepted, beats)
    segs = LC.segments_of(frame).select("time", "trip_id", F.col("unit_id").alias("ambulance_id"), "state",
                                        "patient", "seq", "ord")
    append_by_batch(segs, os.path.join(out, "ambulance_trip_segment"), batch_id, "time")
    data = LC.tracked_of(frame).select("time", F.col("unit_id").alias("ambulance_id"), "speed", "x", "y",
                                       "seq", "track_time")
    append_by_batch(data, os.path.join(out, "ambulance_data"), batch_id, "time")

    versions = LC.facility_changes(facilities.accepted, beats)
    merge_by_batch(versions, os.path.join(out, "hospital"), batch_id, "id", ["ts", "seq", "is_stale"])
    merge_by_batch(incidents.accepted, os.path.join(out, "incident"), batch_id, "id", ["seq"])
    rows = [(name, fleet_table(spark, out, name).count()) for name in FLEET_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def run_spectrum_table(spark: SparkSession, root: str, out: str, mode: str = "first") -> DataFrame:
    """Write the death spectrum table and the rejected city messages."""
    city = IN.ingest_city_metrics(read_topic(spark, root, "city_feed"))
    city.rejects.write.mode("overwrite").parquet(os.path.join(out, "city_quarantine"))
    CITY.death_spectrum(spark, root, mode).write.mode("overwrite").parquet(os.path.join(out, "death_spectrum"))
    rows = spark.read.parquet(os.path.join(out, "death_spectrum")).count()
    return spark.createDataFrame([("death_spectrum", rows)], "table_name string, rows bigint")


def run_city_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write typed transfers, vehicles and city deaths, rejected messages, garbage deficits and the spectrum.

    Every table is replaced whole, so running again over the same topics changes nothing.
    """
    transfers = IN.ingest_transfers(read_topic(spark, root, "transfer_feed")).parsed_once()
    vehicles = IN.ingest_vehicles(read_topic(spark, root, "vehicle_feed")).parsed_once()
    city = IN.ingest_city_metrics(read_topic(spark, root, "city_feed")).parsed_once()
    rejects = transfers.rejects.unionByName(vehicles.rejects).unionByName(city.rejects)
    pairs = SV.correlate_requests(SV.garbage_requests(transfers.accepted), vehicles.accepted)
    deaths = SP.detrended_windows(SP.sliding_windows(city.accepted))
    tables = {"transfer": transfers.accepted, "vehicle": vehicles.accepted, "city_deaths": city.accepted,
              "deficit": SV.service_deficits(pairs), "death_spectrum": SP.spectrum(deaths),
              "reject": rejects.select(F.col("table_name").alias("table"), "seq", "reason")}
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(os.path.join(out, name))
    return spark.createDataFrame([(name, spark.read.parquet(os.path.join(out, name)).count()) for name in tables],
                                 "table_name string, rows bigint")


def city_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the city tables job into a fresh folder below the checkpoint root; row counts per table."""
    return run_city_tables(spark, root, scratch_path(spark, "city-tables"))


def fleet_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the fleet tables job into a fresh folder below the checkpoint root; row counts per table."""
    return run_fleet_tables(spark, root, scratch_path(spark, "fleet-tables"))


def death_spectrum_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the death spectrum table below the checkpoint root and read it back."""
    out = scratch_path(spark, "death-spectrum")
    run_spectrum_table(spark, root, out)
    return spark.read.parquet(os.path.join(out, "death_spectrum"))


def dashboard_metrics(segs: DataFrame, incidents: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Every dashboard number recomputed from trip segments, incidents and current hospitals.

    Rows are (metric, day, value): the latest day's state counts and
    availability, the fleet total, and the four response-time means (null day).
    """
    size = FL.fleet_size(hospitals)
    grid = FL.daily_state_grid(segs)
    indicators = FL.current_indicators(grid, FL.fleet_availability(grid, size), size)
    times = RS.response_times(RS.incident_durations(incidents, segs))
    names = ["dispatch_s", "response_s", "trip_s", "transport_s"]
    rows = times.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names])).alias("r"))
    return indicators.unionByName(rows.select("r.metric", F.lit(None).cast("date").alias("day"), "r.value"))


def dashboard_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """The dashboard numbers of the fleet tables below ``tables``.

    Calling this on a timer is the dashboard refresh.
    """
    segs = fleet_table(spark, tables, "ambulance_trip_segment").withColumnRenamed("ambulance_id", "unit_id")
    return dashboard_metrics(segs, fleet_table(spark, tables, "incident"), fleet_table(spark, tables, "hospital"))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write the fleet tables once, then recompute the dashboard numbers from them."""
    out = scratch_path(spark, "dashboard-tables")
    run_fleet_tables(spark, root, out)
    return dashboard_numbers(spark, out)


#: Reading order of the states of one day.
STATE_ORDER = ["EMERGENCY", "WAIT", "RETURN_EMPTY", "RETURN_FULL", "DESTROYED", "STALE"]
SERIES_SCHEMA = ("place bigint, time timestamp, unit_id bigint, state string, value double, x double, y double, "
                 "series string")


def run_series_export(grid: DataFrame, speeds: DataFrame, positions: DataFrame, out: str) -> DataFrame:
    """Write the dashboard's three series below ``out`` in their reading order, and read them back.

    States go by day, speeds and positions by unit with the newest first.
    """
    null = F.lit(None)
    newest = [F.col("unit_id"), F.col("time").desc()]
    series = {
        "states": (grid.select(F.col("day").cast("timestamp").alias("time"), "state", F.col("units").alias("value")),
                   [F.col("time"), F.array_position(F.array(*map(F.lit, STATE_ORDER)), F.col("state"))]),
        "speeds": (speeds.select(F.col("hour").alias("time"), "unit_id", F.col("mean_speed").alias("value")), newest),
        "positions": (positions.select("time", "unit_id", "x", "y"), newest),
    }
    types = {"time": "timestamp", "unit_id": "bigint", "state": "string", "value": "double", "x": "double", "y": "double"}
    for name, (rows, order) in series.items():
        whole = rows.select(*[(F.col(c) if c in rows.columns else null).cast(t).alias(c) for c, t in types.items()])
        write_in_order(whole, os.path.join(out, f"series={name}"), order)
    return grid.sparkSession.read.schema(SERIES_SCHEMA).parquet(out).select("series", "place", *types)


def dashboard_series_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the dashboard's state, speed and position series as ordered files."""
    frame = LC.track_trips(FLEET.readings(spark, root, dedupe=False), FLEET.heartbeats(spark, root))
    segs, tracked = LC.segments_of(frame), LC.tracked_of(frame)
    latest = FL.latest_unit_state(segs)
    return run_series_export(FL.daily_state_grid(segs), TR.speed_profile(tracked, latest),
                             TR.position_matrix(TR.position_trails(tracked, latest)), scratch_path(spark, "dashboard-series"))


def watermark_lateness(spark: SparkSession, root: str,
                       delays_ms: tuple[int, ...] = (100, 60_000, 3_600_000, 172_800_000)) -> DataFrame:
    """Messages that each topic would lose as late under several watermark delays."""
    readers = {"unit_feed": IN.ingest_unit_readings, "facility_feed": IN.ingest_facility_readings,
               "incident_feed": IN.ingest_incident_messages, "clock_feed": IN.ingest_heartbeats,
               "city_feed": IN.ingest_city_metrics, "transfer_feed": IN.ingest_transfers,
               "vehicle_feed": IN.ingest_vehicles}
    messages = None
    for table, reader in readers.items():
        topic = read_topic(spark, root, table)
        accepted = reader(topic).accepted
        arrived = topic.select(F.col("msg_offset").alias("seq"), F.col("msg_ts").alias("arrived")).dropDuplicates(["seq"])
        rows = accepted.select("seq", F.col("time" if table == "incident_feed" else "ts").alias("ts")).join(arrived, "seq")
        rows = rows.select(F.lit(table).alias("table_name"), "seq", "arrived", "ts")
        messages = rows if messages is None else messages.unionByName(rows)
    return lateness(messages, list(delays_ms), list(readers))
