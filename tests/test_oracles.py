"""Queries against their DuckDB statements, over the smallest tables."""

import math
import os
from datetime import datetime, timezone

import duckdb
import pytest

from fleetstream.plans import city, fleet
from fleetstream.plans.oracles import oracle_queries

QUERIES = {
    "building_health": city.building_health,
    "flatten_offers": city.flatten_offers,
    "vehicle_readings_from_samples": city.vehicle_readings_from_samples,
    "service_vehicles": city.service_vehicles,
    "latest_unit_snapshot": fleet.latest_unit_snapshot,
    "unit_speed_summary": fleet.unit_speed_summary,
}


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, small, name):
    sql = oracle_queries()[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(small):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(small, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=repr)
    df = QUERIES[name](spark, small).select(*cols)
    got = sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)
    assert got == expected
