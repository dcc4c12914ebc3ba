from datetime import datetime

from fleetstream.operators import fleet as FL
from fleetstream.operators import lifecycle as LC
from fleetstream.operators import response as RS
from fleetstream.operators import tracks as TR
from helpers import heartbeats, minute, readings, rows_of
from test_lifecycle import G1_BEATS, G1_READINGS

INCIDENT_SCHEMA = ("seq long, id string, time timestamp, enroute_time timestamp, citizen_id long, "
                   "building_id long, priority int, in_ambulance boolean, x double, y double")


def _incidents(spark, rows):
    out = []
    for i, (citizen, reported, enroute, transported) in enumerate(rows):
        out.append((i, f"{citizen}", minute(reported), None if enroute is None else minute(enroute), citizen, 1, 3,
                    transported, 0.0, 0.0))
    return spark.createDataFrame(out, INCIDENT_SCHEMA)


def test_golden_response_times(spark):
    frame = LC.track_trips(readings(spark, G1_READINGS), heartbeats(spark, G1_BEATS))
    incidents = _incidents(spark, [(7, 0, 10, True), (9, 6, 10, True), (11, 0, 39, True), (12, 0, None, False)])
    durations = RS.incident_durations(RS.incident_current(incidents), LC.segments_of(frame))
    r = RS.response_times(durations).first()
    assert abs(r.dispatch_s - 11 * 60) < 1e-6
    assert abs(r.response_s - 20 * 60) < 1e-6
    assert abs(r.trip_s - 120 * 60) < 1e-6
    assert abs(r.transport_s - 100 * 60) < 1e-6
    sums = {x.state: x for x in RS.duration_sums(durations).collect()}
    assert sums[None].state_count == 0 and sums[None].dispatch_sum_s == 39 * 60
    pairs = RS.incident_segment_pairs(RS.incident_current(incidents), LC.segments_of(frame)).collect()
    for state, total in sums.items():
        same = [p for p in pairs if p.state == state]
        assert abs(sum(p.dispatch_s or 0 for p in same) - (total.dispatch_sum_s or 0)) < 1e-6
        assert abs(sum(p.segment_s or 0 for p in same) - (total.segment_sum_s or 0)) < 1e-6
    day = RS.daily_response_times(durations).first()
    assert (day.day.isoformat(), day.dispatch_s) == ("2024-01-01", r.dispatch_s)


def test_incident_upsert_latest_arrival_wins(spark):
    rows = [(0, "a", minute(0), None, 7, 1, 3, False, 0.0, 0.0),
            (1, "a", minute(0), minute(10), 7, 1, 3, True, 0.0, 0.0)]
    two = spark.createDataFrame(rows, INCIDENT_SCHEMA)
    assert RS.incident_current(two).first().enroute_time == minute(10).replace(tzinfo=None)
    three = two.unionByName(spark.createDataFrame([(2, "a", minute(0), None, 7, 1, 3, False, 0.0, 0.0)],
                                                  INCIDENT_SCHEMA))
    cur = RS.incident_current(three).collect()
    assert len(cur) == 1 and cur[0].enroute_time is None and cur[0].in_ambulance is False


def _segment_rows(spark, rows):
    out = [(unit, i, 1, datetime(2024, 1, day, 12, i), "t", 1, state) for i, (unit, day, state) in enumerate(rows)]
    return spark.createDataFrame(out, "unit_id long, seq long, ord int, time timestamp, trip_id string, "
                                      "patient long, state string")


def test_golden_availability(spark):
    segs = _segment_rows(spark, [(1, 1, "EMERGENCY"), (1, 1, "WAIT"), (1, 4, "DESTROYED"),
                                 (2, 2, "EMERGENCY"), (3, 2, "CONFUSED")])
    grid = FL.daily_state_grid(segs)
    assert grid.count() == 18
    size = spark.createDataFrame([(4,)], "total long")
    avail = {r.day.day: (r.assigned, r.available, r.percent) for r in FL.fleet_availability(grid, size).collect()}
    assert avail == {1: (1, 3, 75.0), 2: (2, 2, 50.0), 4: (1, 3, 75.0)}
    nonzero = rows_of(grid.filter("units > 0"), "day", "state", "units")
    assert [(d.day, s, u) for d, s, u in nonzero] == [
        (1, "WAIT", 1), (2, "EMERGENCY", 1), (2, "WAIT", 1), (4, "DESTROYED", 1), (4, "EMERGENCY", 1)]
    as_of = FL.state_as_of_days(segs)
    direct = {}
    for r in as_of.collect():
        direct[(r.day.day, r.unit_id)] = r.state
    assert direct[(4, 3)] == "CONFUSED" and direct[(4, 2)] == "EMERGENCY" and (1, 2) not in direct
    ind = {r.metric: r.value for r in FL.current_indicators(grid, FL.fleet_availability(grid, size), size).collect()}
    assert ind["responding"] == 1.0 and ind["available"] == 3.0 and ind["total"] == 4.0


def test_grid_matches_as_of_counts(spark, small):
    from fleetstream.plans import fleet
    segs = fleet.segments(spark, small)
    grid = {(r.day, r.state): r.units for r in FL.daily_state_grid(segs).collect()}
    counts = {}
    for r in FL.state_as_of_days(segs).collect():
        counts[(r.day, r.state)] = counts.get((r.day, r.state), 0) + 1
    for key, units in grid.items():
        assert counts.get(key, 0) == units


def test_golden_trails_and_speeds(spark):
    rows = [(1, m, "EMERGENCY", False, [4], float(m), float(m), float(-m)) for m in range(600)]
    frame = LC.track_trips(readings(spark, rows), heartbeats(spark, []))
    tracked = LC.tracked_of(frame)
    latest = FL.latest_unit_state(LC.segments_of(frame))
    trail = rows_of(TR.position_trails(tracked, latest), "rank", "time")
    assert [t.minute + 60 * t.hour for _, t in trail] == [599, 499, 399, 299, 199]
    prof = {r.hour.hour: r for r in TR.speed_profile(tracked, latest).collect()}
    assert len(prof) == 9 and prof[1].mean_speed == 109.5 and prof[1].readings == 20
    live = rows_of(TR.live_trails(readings(spark, rows)), "rank", "ts")
    assert [t.minute + 60 * t.hour for _, t in live] == list(range(599, 589, -1))
    head = TR.unit_headings(TR.position_trails(tracked, latest)).first()
    assert head.heading is not None


def test_live_trail_drops_returned_unit(spark):
    rows = [(1, 0, "EMERGENCY", False, [4]), (1, 1, "RETURN_FULL", True, [4]),
            (2, 0, "RETURN_EMPTY", True, [5]), (2, 1, "EMERGENCY", False, [5])]
    live = rows_of(TR.live_trails(readings(spark, rows)), "unit_id", "rank")
    assert live == [(2, 1)]
