import collections

from pyspark.sql import functions as F

from fleetstream.operators import lifecycle as LC
from fleetstream.plans import fleet
from helpers import FACILITY_SCHEMA, heartbeats, minute, readings, rows_of
from model import model_facility, model_trips, to_micros

G1_BEATS = [(90, 1000), (100, 120000), (120, 1000), (130, 1000)]
G1_READINGS = [
    (1, 0, "EMERGENCY", False, []),
    (1, 10, "EMERGENCY", False, [7]),
    (1, 20, "EMERGENCY", False, [7]),
    (1, 30, "WAIT", False, [7]),
    (1, 40, "RETURN_FULL", False, [8]),
    (1, 60, "RETURN_FULL", True, []),
    (2, 10, "EMERGENCY", False, [9]),
    (2, 20, "RETURN_EMPTY", False, [5]),
    (2, 30, "EMERGENCY", False, [3, 4]),
]


def test_golden_trips(spark):
    frame = LC.track_trips(readings(spark, G1_READINGS), heartbeats(spark, G1_BEATS), chunk_seconds=600)
    segs = rows_of(LC.segments_of(frame), "unit_id", "time", "ord", "trip_id", "state")
    a, b, c = "2024-01-01T00:10:00Z-7", "2024-01-01T00:10:00Z-9", "2024-01-01T00:30:00Z-9"
    assert segs == sorted([
        (1, minute(10).replace(tzinfo=None), 1, a, "EMERGENCY"),
        (1, minute(30).replace(tzinfo=None), 1, a, "WAIT"),
        (1, minute(40).replace(tzinfo=None), 1, a, "RETURN_FULL"),
        (1, minute(130).replace(tzinfo=None), 2, a, "DESTROYED"),
        (2, minute(10).replace(tzinfo=None), 1, b, "EMERGENCY"),
        (2, minute(20).replace(tzinfo=None), 1, b, "RETURN_EMPTY"),
        (2, minute(30).replace(tzinfo=None), 0, b, "STALE"),
        (2, minute(30).replace(tzinfo=None), 1, c, "EMERGENCY"),
        (2, minute(120).replace(tzinfo=None), 2, c, "STALE"),
    ])
    assert LC.tracked_of(frame).count() == 8
    tombs = rows_of(LC.tombstones_of(frame, "unit_id"), "unit_id", "lifetime", "ts")
    assert tombs == [(1, 0, minute(130).replace(tzinfo=None)), (2, 0, minute(120).replace(tzinfo=None))]


def test_golden_facility(spark):
    rows = [(0, 5, minute(0), 4, 10.2, -0.9), (1, 5, minute(10), 4, 10.9, 0.9), (2, 5, minute(20), 4, 11.0, 0.9),
            (3, 5, minute(30), 6, 11.0, 0.9), (4, 5, minute(140), 3, 11.0, 0.9)]
    fac = spark.createDataFrame(rows, FACILITY_SCHEMA)
    changes = LC.facility_changes(fac, heartbeats(spark, G1_BEATS), chunk_seconds=600)
    got = rows_of(changes, "seq", "is_stale", "ambulances")
    assert got == [(0, False, 4), (2, False, 4), (3, False, 6), (3, True, 0), (4, False, 3)]
    from fleetstream.operators.fleet import facility_current
    current = rows_of(facility_current(changes), "id", "ambulances")
    assert current == [("2024-01-01T00:00:00Z-5", 0), ("2024-01-01T02:20:00Z-5", 3)]


def test_no_heartbeats_no_tombstones(spark):
    empty = spark.createDataFrame([], "seq long, ts timestamp, time_per_frame_ms double, timeout_ms double")
    frame = LC.track_trips(readings(spark, G1_READINGS), empty)
    assert LC.tombstones_of(frame, "unit_id").count() == 0
    assert LC.segments_of(frame).filter("ord = 2").count() == 0


def _model_sets(r_rows, hb_rows):
    by = collections.defaultdict(list)
    for x in r_rows:
        by[x["unit_id"]].append(x)
    tombs, segs, tracked = set(), set(), set()
    for unit, rows in by.items():
        t, s, k = model_trips(rows, hb_rows)
        tombs |= {(unit, x["lifetime"], x["ts_ms"]) for x in t}
        segs |= {(unit, x["seq"], x["ord"], x["time_ms"], x["patient"], x["state"]) for x in s}
        tracked |= {(x["seq"], to_micros(x["track_time"])) for x in k}
    return tombs, segs, tracked


def _spark_sets(frame):
    tombs = {(r.unit_id, r.lifetime, to_micros(r.ts) // 1000) for r in LC.tombstones_of(frame, "unit_id").collect()}
    segs = {(r.unit_id, r.seq, r.ord, to_micros(r.time) // 1000, r.patient, r.state)
            for r in LC.segments_of(frame).collect()}
    tracked = {(r.seq, to_micros(r.track_time)) for r in LC.tracked_of(frame).collect()}
    return tombs, segs, tracked


def test_batch_matches_row_model_on_tables(spark, small):
    r = fleet.readings(spark, small)
    h = fleet.heartbeats(spark, small)
    expected = _model_sets([x.asDict() for x in r.collect()], [x.asDict() for x in h.collect()])
    assert _spark_sets(LC.track_trips(r, h)) == expected
    assert len(expected[1]) > 0


def test_chunk_width_does_not_change_results(spark, small):
    """Splitting busy keys into finer chunks must give identical rows."""
    r = fleet.readings(spark, small, dedupe=False)
    h = fleet.heartbeats(spark, small)
    coarse = _spark_sets(LC.track_trips(r, h, chunk_seconds=365 * 86400))
    fine = _spark_sets(LC.track_trips(r, h, chunk_seconds=600))
    assert coarse == fine


def test_odd_tables_match_model(spark, data_dir):
    import os
    odd = os.path.join(data_dir, "odd")
    r = fleet.readings(spark, odd)
    h = fleet.heartbeats(spark, odd)
    expected = _model_sets([x.asDict() for x in r.collect()], [x.asDict() for x in h.collect()])
    assert _spark_sets(LC.track_trips(r, h)) == expected


def test_facility_changes_match_model(spark, small):
    f = fleet.facility_readings(spark, small)
    h = fleet.heartbeats(spark, small)
    hb = [x.asDict() for x in h.collect()]
    by = collections.defaultdict(list)
    for x in f.collect():
        by[x.facility_id].append(x.asDict())
    expected = set()
    for key, rows in by.items():
        expected |= {(key, v["seq"], v["is_stale"], v["ts_ms"], v["ambulances"]) for v in model_facility(rows, hb)}
    got = {(r.facility_id, r.seq, r.is_stale, to_micros(r.ts) // 1000, r.ambulances)
           for r in LC.facility_changes(f, h).collect()}
    assert got == expected


def test_tombstones_are_strictly_after_timeout(spark):
    # Unit 2 sits exactly one hour before the 90-minute heartbeat: not stale yet.
    frame = LC.track_trips(readings(spark, G1_READINGS), heartbeats(spark, [(90, 1000)]))
    assert rows_of(LC.tombstones_of(frame, "unit_id"), "unit_id") == []
    frame = LC.track_trips(readings(spark, G1_READINGS), heartbeats(spark, [(90.01, 1000)]))
    assert rows_of(LC.tombstones_of(frame, "unit_id"), "unit_id") == [(2,)]
    assert LC.segments_of(frame).filter((F.col("unit_id") == 2) & (F.col("ord") == 2)).count() == 1


def test_segments_take_no_columns_that_they_do_not_depend_on(spark):
    r, h = readings(spark, G1_READINGS), heartbeats(spark, G1_BEATS)
    cols = LC.SEGMENT_COLUMNS
    narrow = r.select("seq", "unit_id", "ts", "state", "arriving", "patients")
    expected = rows_of(LC.segments_of(LC.track_trips(r, h)), *cols)
    assert expected and rows_of(LC.trip_segments(narrow, h), *cols) == expected
    plan = LC.trip_segments(r, h)._jdf.queryExecution().optimizedPlan().toString()
    assert not any(f"{c}#" in plan for c in ("speed", "source", "target"))


def test_segments_write_only_readings_at_which_something_turns(spark):
    steady = [(3, 5 * i, "WAIT", False, [4] if i >= 10 else []) for i in range(40)]
    back = [(3, 500 + 5 * i, "WAIT", False, [4]) for i in range(10)]
    r = readings(spark, G1_READINGS + steady + back)
    h = heartbeats(spark, [*G1_BEATS, (400, 1000), (900, 1000)])
    cols = LC.SEGMENT_COLUMNS
    frame = LC.track_trips(r, h)
    expected = rows_of(LC.segments_of(frame), *cols)
    for seconds in (600, 86_400):
        assert rows_of(LC.trip_segments(r, h, seconds), *cols) == expected
    assert frame.where("unit_id = 3").count() == 50
    # The first of all, of those with a patient and after the silence, and the last before each silence.
    turns = LC.track_trips(r, h, turns_only=True).where("unit_id = 3")
    assert [s for s, in rows_of(turns, "seq")] == [9, 19, 48, 49, 58]
    tombs = ["unit_id", "lifetime", "ts", "last_seen"]
    assert rows_of(LC.stale_tombstones(r, h), *tombs) == rows_of(LC.tombstones_of(frame, "unit_id"), *tombs)
