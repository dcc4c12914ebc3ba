import tempfile

from fleetstream.plans import city, fleet, jobs
from fleetstream.sources.tables import current_rows, merge_by_batch


def _table(spark, out, name):
    df = jobs.fleet_table(spark, out, name)
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()))


def test_fleet_tables_rerun_changes_nothing(spark, small):
    out = tempfile.mkdtemp(prefix="fleet-tables-")
    first = {r.table_name: r.rows for r in jobs.run_fleet_tables(spark, small, out, batch_id=0).collect()}
    before = {name: _table(spark, out, name) for name in jobs.FLEET_TABLES}
    second = {r.table_name: r.rows for r in jobs.run_fleet_tables(spark, small, out, batch_id=0).collect()}
    after = {name: _table(spark, out, name) for name in jobs.FLEET_TABLES}
    assert first == second and before == after
    assert first["ambulance_trip_segment"] == fleet.trip_segments(spark, small).count()
    assert first["ambulance_data"] == fleet.tracked_readings(spark, small).count()
    assert first["hospital"] == fleet.facility_current(spark, small).count()
    assert first["incident"] == fleet.incident_current(spark, small).count()


def test_city_tables_account_for_every_message(spark, small):
    out = tempfile.mkdtemp(prefix="city-tables-")
    first, second = ({r.table_name: r.rows for r in jobs.run_city_tables(spark, small, out).collect()} for _ in range(2))
    assert first == second
    offsets = sum(spark.read.parquet(f"{small}/{t}.parquet").select("msg_offset").distinct().count()
                  for t in ("transfer_feed", "vehicle_feed", "city_feed"))
    assert sum(first[t] for t in ("transfer", "vehicle", "city_deaths", "reject")) == offsets
    assert first["deficit"] == city.service_deficits(spark, small).count()


def test_merge_writes_only_buckets_with_new_rows(spark, tmp_path):
    def rows(pairs):
        return spark.createDataFrame([(k, seq, v) for k, seq, v in pairs], "id string, seq long, v int")

    path = str(tmp_path)
    merge_by_batch(rows([(f"k{i}", 1, i) for i in range(200)]), path, 0, "id", ["seq"])
    for _ in range(2):  # a batch may run again
        merge_by_batch(rows([("k7", 2, None), ("k8", 0, -1)]), path, 3, "id", ["seq"])
    merge_by_batch(rows([]), path, 4, "id", ["seq"])
    merge_by_batch(rows([("new", 1, 5), ("k7", 3, 70)]), path, 5, "id", ["seq"])
    expected = {f"k{i}": i for i in range(200)}
    schema = "id string, v int"
    assert dict(map(tuple, current_rows(spark, path, schema, before=1).collect())) == expected
    assert dict(map(tuple, current_rows(spark, path, schema, before=5).collect())) == expected | {"k7": None}
    assert dict(map(tuple, current_rows(spark, path, schema).collect())) == expected | {"k7": 70, "new": 5}
    assert len(list((tmp_path / "batch_id=3").glob("bucket=*"))) <= 2
    assert current_rows(spark, f"{path}/none", schema).count() == 0
