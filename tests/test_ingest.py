from datetime import datetime

from fleetstream.plans import fleet
from fleetstream.sources import ingest as IN
from fleetstream.sources.publish import as_topic_dump, publish_readings

TOPIC = "msg_offset long, msg_key string, msg_value string, msg_ts timestamp"
T = datetime(2036, 1, 1)

# Messages below are made up for the test; several are deliberately broken.
GOOD = '{"timestamp":"2032-01-01T00:37:43.5402410Z","speed":52.458,"state":"EMERGENCY","arriving":false,"patients":[224],"x":2441.603,"z":4188.732,"source":2964,"target":30373}'
UNIT_CASES = [
    ("1", GOOD, None),
    (" 1", GOOD, "bad_key"),
    (None, GOOD, "bad_key"),
    ("1", GOOD[:40], "bad_json"),
    ("1", "not json: " + GOOD, "bad_json"),
    ("1", "[1, 2]", "bad_json"),
    ("1", GOOD.replace("2032-01-01T00:37:43.5402410Z", "2032-01-01 00:37:43"), "bad_timestamp"),
    ("1", GOOD.replace('"EMERGENCY"', '"emergency"'), "bad_state"),
    ("1", GOOD.replace('"EMERGENCY"', 'null'), "bad_state"),
    ("1", GOOD.replace('"EMERGENCY"', '"PARKED"'), "bad_state"),
    ("1", GOOD.replace('"state":"EMERGENCY",', ''), "bad_state"),
    ("1", GOOD + " trailing", "bad_json"),
    ("1", GOOD + GOOD, "bad_json"),
    ("1", GOOD + "]}", "bad_json"),
    ("1", GOOD + " ] , [{}", "bad_json"),
    ("1", GOOD + ", 1, {}", "bad_json"),
    ("1\n", GOOD, "bad_key"),
    ("1", GOOD.replace('0Z"', '0Z\\n"'), "bad_timestamp"),
    ("1", GOOD + "," + GOOD, "bad_json"),
    ("1", GOOD.replace('{', '{"speed":1.5,'), "bad_json"),
    ("1", GOOD.replace('52.458', '"52.458"'), "bad_type"),
    ("1", GOOD.replace('[224]', '"224"'), "bad_type"),
    ("1", GOOD.replace('"timestamp":"2032-01-01T00:37:43.5402410Z",', ''), "missing_field"),
    ("1", GOOD.replace('"arriving":false,', '').replace('"patients":[224]', '"patients":null'), None),
    ("1", GOOD.replace('}', ',"debug":"' + "x" * 3000 + '"}'), None),
]


def test_unit_reject_reasons(spark):
    rows = [(i, k, v, T) for i, (k, v, _) in enumerate(UNIT_CASES)]
    raw = spark.createDataFrame(rows + rows[:3], TOPIC)
    out = IN.ingest_unit_readings(raw)
    got = {r.seq: r.reason for r in out.rejects.collect()}
    expected = {i: reason for i, (_, _, reason) in enumerate(UNIT_CASES) if reason}
    assert got == expected
    accepted = {r.seq: r for r in out.accepted.collect()}
    assert sorted(accepted) == [i for i, c in enumerate(UNIT_CASES) if c[2] is None]
    r0 = accepted[0]
    assert r0.ts == datetime(2032, 1, 1, 0, 37, 43, 540241) and r0.patients == [224]
    assert r0.speed == float.__float__(__import__("numpy").float32(52.458).item())
    defaults = accepted[len(UNIT_CASES) - 2]
    assert defaults.arriving is False and defaults.patients == []


def test_readings_round_trip(spark, small):
    readings = fleet.readings(spark, small)
    msgs = publish_readings(readings)
    back = IN.ingest_unit_readings(as_topic_dump(msgs)).accepted
    cols = [c for c in readings.columns if c != "seq"]

    def rows(df):
        return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(cols).collect())

    assert rows(back) == rows(readings)


def test_reject_summary_accounts_for_every_offset(spark, small):
    summary = {(r.table_name, r.reason): r.rejected for r in fleet.reject_summary(spark, small).collect()}
    raw = spark.read.parquet(f"{small}/unit_feed.parquet")
    distinct = raw.select("msg_offset").distinct().count()
    accepted = fleet.readings(spark, small).count()
    rejected = sum(v for (t, _), v in summary.items() if t == "unit_feed")
    assert accepted + rejected == distinct


def test_city_deaths_accept_quoted_numbers(spark):
    rows = [(0, '{"Key":0}', '{"Timestamp":"2032-01-01T00:00:30.27674Z","Deaths":25}', T),
            (1, '{"Key":0}', '{"Timestamp":"2032-01-01T03:00:00Z","Deaths":"17"}', T),
            (2, '{"Key":0}', '{"Timestamp":"2032-01-01T06:00:00Z"}', T),
            (3, '{"Key":0}', '{"Timestamp":"2032-01-01T06:00:00Z","Deaths":"many"}', T),
            (4, '{"Key":0}', '{"Timestamp":"2032-01-01T06:00:00Z","Deaths":3.7}', T),
            (5, '{"Key":0}', '{"Timestamp":"2032-01-01T06:00:00Z","Deaths":1e2}', T)]
    out = IN.ingest_city_metrics(spark.createDataFrame(rows, TOPIC))
    assert sorted((r.seq, r.deaths) for r in out.accepted.collect()) == [(0, 25), (1, 17), (4, 3), (5, 100)]
    assert {r.seq: r.reason for r in out.rejects.collect()} == {2: "missing_field", 3: "bad_type"}


def test_transfer_ids_keep_full_value(spark):
    rows = [(0, '{"Key":768}', '{"Timestamp":"2024-01-01T00:00:10Z","Active":true,"Priority":3,"Amount":31,'
                               '"PositionEastward":4,"PositionNorthward":9,"Reason":0,"Building":40000,'
                               '"Vehicle":0,"Citizen":0}', T)]
    r = IN.ingest_transfers(spark.createDataFrame(rows, TOPIC)).accepted.first()
    assert r.building == 40000 and r.slot_key == 768 and r.reason == "GARBAGE"


def test_vehicle_names_without_bit_sets(spark):
    """Made-up messages of a truck, with and without its bit sets."""
    body = '{"Timestamp":"2024-01-01T00:00:10Z","Target":7%s}'
    rows = [(i, '{"Key":5}', body % extra, T, "in.telemetry.vehicle.fire") for i, extra in enumerate(
        ["", ',"VehicleCategory":536870912,"Flags":4294969344', ',"Flags":"many"'])]
    found = IN.ingest_vehicles(spark.createDataFrame(rows, TOPIC + ", msg_topic string")).accepted.orderBy("seq").collect()
    assert [r.categories for r in found] == [["NONE"], ["NONE", "GARBAGE_TRUCK"], ["NONE"]]
    assert [r.flags for r in found] == [["CREATED"], ["CREATED", "ARRIVING", "FLOATING"], ["CREATED"]]
    assert [(r.service, r.vehicle_id, r.target, r.capacity) for r in found] == [("fire", 5, 7, 0)] * 3
