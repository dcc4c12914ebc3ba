"""Follow-up analyses against plain loops over made-up events, ties and missing keys included."""

import math
import os
import random
from datetime import date, datetime, timedelta

from fleetstream.operators import alerts, cases
from fleetstream.plans import jobs
from fleetstream.sources.export import write_in_order

START = datetime(2032, 1, 1)


def _time(rng, days=6):
    return START + timedelta(minutes=30 * rng.randrange(48 * days))


def test_pileups_lead_to_the_next_calls(spark):
    rng = random.Random(1)
    buildings = [1] * 6 + [2, 3, None]
    calls = [(i, rng.choice(buildings), _time(rng), rng.choice(["SICK", "SICK2", "DEAD", "GARBAGE"])) for i in range(300)]
    pileups = [(i, rng.choice(buildings), "late", _time(rng)) for i in range(500, 620)]

    def following(building, ts, reasons):
        later = [(t, s) for s, b, t, r in calls if b is not None and b == building and r in reasons and t > ts]
        return min(later, default=(None, None))

    expected = set()
    for seq, building, kind, ts in pileups:
        sick_ts, sick = following(building, ts, ("SICK", "SICK2"))
        dead_ts, dead = following(building, sick_ts, ("DEAD",)) if sick_ts else (None, None)
        expected.add((seq, building, kind, ts, sick, sick_ts, dead, dead_ts))
    found = cases.pileup_knock_on(spark.createDataFrame(pileups, "seq long, building int, kind string, ts timestamp"),
                                  spark.createDataFrame(calls, "seq long, building int, ts timestamp, reason string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_each_trip_serves_one_incident(spark):
    rng = random.Random(2)
    incidents = [(f"i{i}", rng.choice([1, 1, 1, 2, 3]), t := _time(rng),
                  rng.choice([None, t + timedelta(minutes=30, microseconds=700), t + timedelta(hours=3)])) for i in range(60)]
    incidents = list({(c, t): (i, c, t, e) for i, c, t, e in incidents}.values())
    trips = [(u, f"t{u}-{i}", rng.choice([1, 1, 2, 4]), s := _time(rng), s + timedelta(hours=1), "DESTROYED")
             for i in range(40) for u in (7, 8)]
    segments = [(u, t, s + timedelta(minutes=m), state) for u, t, _, s, _, _ in trips[::2] for m, state in ((9, "WAIT"), (4, "WAIT"), (1, "EMERGENCY"))]
    served = {}
    for trip in trips:
        sent = [(e.replace(microsecond=e.microsecond // 1000 * 1000), t, i) for i, c, t, e in incidents if e and c == trip[2]]
        sent = [s for s in sent if s[0] <= trip[3]]
        if sent:
            served.setdefault(max(sent)[2], []).append(trip)
    expected = []
    for i, c, t, e in incidents:
        first = min(served.get(i, []), key=lambda x: (x[3], x[0]), default=(None,) * 6)
        scene = min((s[2] for s in segments if s[:2] == first[:2] and s[3] == "WAIT"), default=None)
        expected.append((i, c, t, e, len(served.get(i, [])), first[0], first[1], first[3], scene, first[4], first[5]))
    found = cases.incident_case_history(
        spark.createDataFrame(incidents, "id string, citizen_id long, time timestamp, enroute_time timestamp"),
        spark.createDataFrame(trips, "unit_id long, trip_id string, patient long, start_time timestamp, end_time timestamp, outcome string"),
        spark.createDataFrame(segments, "unit_id long, trip_id string, time timestamp, state string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert sum(e[4] for e in expected) > 20


def test_nearest_open_hospital(spark):
    rng = random.Random(3)
    versions = [(f, seq, stale := rng.random() < 0.2, _time(rng), 0 if stale else rng.randrange(3),
                 0.0 if stale else float(rng.randrange(40)), 0.0 if stale else float(rng.randrange(40)))
                for seq, f in enumerate([1, 2, 3, 4, 5, 6, 7] * 6)]
    incidents = [(f"i{i}", _time(rng), float(rng.randrange(-5, 60)), float(rng.randrange(40))) for i in range(80)]
    schema = "id string, time timestamp, x double, y double"
    version_schema = "facility_id long, seq long, is_stale boolean, ts timestamp, ambulances int, x double, y double"
    for known in (versions, versions[:1], []):
        expected = []
        for i, t, x, y in incidents:
            standing = {}
            for v in sorted(known, key=lambda v: (v[3], v[1], v[2])):
                if v[3] <= t:
                    standing[v[0]] = v
            near = [(math.sqrt((x - v[5]) ** 2 + (y - v[6]) ** 2), f, v[4]) for f, v in standing.items() if not v[2] and v[4] > 0]
            d, f, a = min(near, default=(None, None, None))
            expected.append((i, t, len(near), f, a, d))
        found = cases.incident_nearest_hospital(spark.createDataFrame(incidents, schema), spark.createDataFrame(known, version_schema))
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_death_waves(spark):
    deaths = [3, 9, 1, 1, 2, 2, 5, 9, 9, 1, 3, 4, 0, 0, 0, 1, 0, 50, 60]
    days = [(date(2032, 1, 1) + timedelta(days=i), n) for i, n in enumerate(deaths)]
    wave = [i >= 3 and n * 3 > 2 * sum(deaths[i - 3:i]) for i, n in enumerate(deaths)]
    expected, i = [], 0
    while i < len(deaths):
        j = i
        while j < len(deaths) and wave[j]:
            j += 1
        if j > i:
            top = max(range(i, j), key=lambda k: (deaths[k], -k))
            expected.append((days[i][0], days[j - 1][0], j - i, sum(deaths[i:j]), *days[top], sum(deaths[i - 3:i]) / 3, j == len(deaths)))
        i = max(i + 1, j)
    found = alerts.death_waves(spark.createDataFrame(days, "day date, deaths long"), 3).orderBy("start_day").collect()
    assert list(map(tuple, found)) == expected and expected[-1][-1] and len(expected) > 2
    assert alerts.death_waves(spark.createDataFrame(days[:2], "day date, deaths long"), 3).count() == 0


def test_lateness_against_a_loop(spark):
    rng = random.Random(4)
    rows = [("a", i, START + timedelta(minutes=rng.randrange(300)), _time(rng, 1)) for i in range(200)] + [("b", 1, START, START)]
    newest, late = None, []
    for _, _, _, ts in sorted((r[2], r[1], r[0], r[3]) for r in rows if r[0] == "a"):
        late.append(max(0.0, (newest - ts).total_seconds()) if newest else 0.0)
        newest = max(newest or ts, ts)
    delays = [0, 1_800_000, 36_000_000]
    expected = [("a", d, 200, sum(x * 1000 > d for x in late), max(late)) for d in delays]
    expected += [("b", d, 1, 0, 0.0) for d in delays] + [("c", d, 0, 0, None) for d in delays]
    found = alerts.lateness(spark.createDataFrame(rows, "table_name string, seq long, arrived timestamp, ts timestamp"), delays, ["a", "b", "c"])
    assert sorted(map(tuple, found.collect())) == expected


def test_series_files_in_name_order(spark, tmp_path):
    rng = random.Random(5)
    units = [(START + timedelta(hours=i), u, float(i)) for u in range(40) for i in rng.sample(range(100), 30)]
    rows = spark.createDataFrame(units, "time timestamp, unit_id long, value double").repartition(7)
    write_in_order(rows, f"{tmp_path}/x", [rows["unit_id"], rows["time"].desc()])
    read = []
    for name in sorted(n for n in os.listdir(tmp_path / "x") if n.endswith(".parquet")):
        read += [(r.place, r.unit_id, r.time, r.value) for r in spark.read.parquet(f"{tmp_path}/x/{name}").collect()]
    ordered = sorted(units, key=lambda r: (r[1], -r[0].timestamp()))
    assert read == [(i, u, t, v) for i, (t, u, v) in enumerate(ordered, 1)]


def test_empty_series_have_no_rows(spark, tmp_path):
    grid = spark.createDataFrame([(date(2032, 1, 2), "WAIT", 3), (date(2032, 1, 1), "STALE", 1), (date(2032, 1, 2), "EMERGENCY", 2)],
                                 "day date, state string, units long")
    speeds = spark.createDataFrame([], "unit_id long, hour timestamp, mean_speed double")
    places = spark.createDataFrame([], "unit_id long, time timestamp, x double, y double")
    found = jobs.run_series_export(grid, speeds, places, str(tmp_path / "out")).orderBy("place").collect()
    assert [(r.series, r.place, r.state, r.value) for r in found] == [
        ("states", 1, "STALE", 1.0), ("states", 2, "EMERGENCY", 2.0), ("states", 3, "WAIT", 3.0)]


def test_outages_end_with_the_next_version(spark):
    rows = [(1, 5, False, "a", START, 4), (1, 5, True, "a", START + timedelta(hours=2), 0),
            (1, 9, False, "b", START + timedelta(hours=5, milliseconds=500), 2), (1, 9, True, "b", START + timedelta(days=80), 0),
            (2, 7, False, "c", START, 1)]
    versions = spark.createDataFrame([(*r, 0.0, 0.0) for r in rows], "facility_id long, seq long, is_stale boolean, id string, "
                                     "ts timestamp, ambulances int, x double, y double")
    found = sorted(map(tuple, cases.hospital_outages(versions).collect()))
    assert found == [(1, rows[1][4], "a", 4, rows[2][4], "b", 3 * 3600 + 0.5), (1, rows[3][4], "b", 2, None, None, None)]
