from datetime import datetime, timedelta

from fleetstream.operators import services as SV
from fleetstream.plans import city

T0 = datetime(2024, 1, 1)


def test_golden_deficits(spark):
    req = spark.createDataFrame(
        [(i, T0 + timedelta(seconds=s), b, a, 1, True) for i, (b, s, a) in
         enumerate([(1, 10, 31), (2, 10, 30), (3, 10, 1), (4, 59, 5), (40000, 10, 5), (None, 10, 99)])],
        "seq long, ts timestamp, building int, amount int, priority int, active boolean")
    veh = spark.createDataFrame(
        [(100 + i, "garbage", 50 + i, T0 + timedelta(seconds=s), t, c) for i, (t, s, c) in
         enumerate([(1, 50, 10), (2, 50, 10), (4, 60, 10), (40000, 20, 10)])],
        "seq long, service string, vehicle_id long, ts timestamp, target int, capacity int")
    deficits = {r.building: r.kind for r in SV.service_deficits(SV.correlate_requests(req, veh)).collect()}
    assert deficits == {1: "late", 3: "unfulfilled", 4: "unfulfilled", None: "unfulfilled"}


def test_flatten_offer_keys(spark):
    offer = "struct<active:boolean,priority:int,amount:int,x:int,z:int,building:int,vehicle:int,citizen:bigint>"
    o = (True, 3, 5, 1, 2, 10, 0, 0)
    blocks = spark.createDataFrame([(T0, 2, 3, 2, [o, o, o]), (T0, 255, 0, 1, [o]), (T0, 1, 0, 0, [o]),
                                    (T0, 1, 1, 1, None)],
                                   f"ts timestamp, reason int, priority int, count int, offers array<{offer}>")
    keys = sorted(r.offer_key for r in SV.flatten_offers(blocks).collect())
    assert keys == [4864, 4865]


def test_building_health_brute_force(spark, small):
    got = {r.building_id: (r.residents, r.sick, r.dead) for r in city.building_health(spark, small).collect()}
    b = spark.read.parquet(f"{small}/buildings.parquet").collect()
    h = spark.read.parquet(f"{small}/households.parquet").collect()
    c = {r.citizen_id: r for r in spark.read.parquet(f"{small}/citizens.parquet").collect()}
    expected = {}
    for bl in b:
        if bl.flags & 1:
            ids = {x for hh in h if hh.building_id == bl.building_id for x in (hh.citizens or []) if x != 0}
            expected[bl.building_id] = (len(ids), sum(1 for i in ids if i in c and c[i].sick),
                                        sum(1 for i in ids if i in c and c[i].dead))
    assert got == expected


def test_vehicle_publish_round_trip(spark, small):
    from fleetstream.sources import ingest as IN
    from fleetstream.sources.publish import as_topic_dump
    msgs = city.publish_vehicle_messages(spark, small)
    from pyspark.sql import functions as F
    dump = as_topic_dump(msgs.withColumn("seq", F.monotonically_increasing_id()))
    back = IN.ingest_vehicles(dump).accepted
    assert back.count() == msgs.count()
    assert back.filter("source is null or target is null or categories is null").count() == 0
    sent = city.vehicle_readings_from_samples(spark, small).select("vehicle_id", "ts", "speed", "x", "z")
    assert {tuple(r) for r in back.select(sent.columns).collect()} <= {tuple(r) for r in sent.collect()}


def test_abandonment_factors(spark):
    buildings = spark.createDataFrame([(1, "office", 0), (2, "office", 2), (3, "office", 1), (4, "office", 3),
                                       (70000, None, 0), (6, "police", 1)], "building_id long, service string, flags long")
    offers = spark.createDataFrame([(1, "SICK"), (1, "SICK"), (2, "SICK"), (3, "SICK"), (3, "NONE"), (None, "SICK"), (99, "SICK"),
                                    (70000, "DEAD"), (4464, "DEAD"), (6, None)], "building int, reason string")
    deficits = spark.createDataFrame([(1, "late"), (1, "late"), (6, "unfulfilled")], "building int, kind string")
    rows = [tuple(r) for r in SV.abandonment_factors(buildings, offers, deficits).collect()]
    assert sorted(rows, key=str) == sorted([
        ("office", "SICK", 2, 2, 2, 1, 2.0), ("office", "late", 2, 2, 1, 0, None),
        (None, "DEAD", 1, 0, 1, 0, None), ("police", "unfulfilled", 0, 1, 0, 1, None)], key=str)


def test_abandonment_factors_equal_a_plain_count(spark, small):
    got = {(r.service, r.trouble): tuple(r)[2:6] for r in city.abandonment_factors(spark, small).collect()}
    had = {(r.building, r.reason) for r in city.transfers(spark, small).select("building", "reason").collect() if r.reason != "NONE"}
    had |= {(r.building, r.kind) for r in city.service_deficits(spark, small).select("building", "kind").collect()}
    known = {r.building_id: r for r in spark.read.parquet(f"{small}/buildings.parquet").collect()}
    expected = {}
    for building, trouble in had:
        if building in known and trouble is not None:
            place = known[building]
            counts = expected.setdefault((place.service, trouble), [0, 0])
            counts[place.flags & 1] += 1
    totals = {s: [sum(b.service == s and b.flags & 1 == f for b in known.values()) for f in (0, 1)]
              for s in {b.service for b in known.values()}}
    assert got and got == {k: (*totals[k[0]], *v) for k, v in expected.items()}
