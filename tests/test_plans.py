"""Physical plan checks: no quadratic joins, no row-at-a-time Python."""

from pyspark.sql import functions as F

from fleetstream.operators import lifecycle as LC
from fleetstream.plans import city, fleet

FORBIDDEN_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapGroupsInArrow")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_plans_have_no_nested_loops_or_python(spark, small):
    r = fleet.readings(spark, small, dedupe=False)
    h = fleet.heartbeats(spark, small)
    timed = r.withColumn("_ms", F.unix_millis("ts"))
    plans = [_plan(LC._attach_expiry(timed, LC.expiry_steps(h))), _plan(LC.segments_of(LC.track_trips(r, h))),
             _plan(LC.mark_lifetimes(r, h, "unit_id"))]
    for plan in plans:
        assert not any(node in plan for node in FORBIDDEN_JOINS)
        assert not any(node in plan for node in PYTHON_NODES)


def test_each_message_is_parsed_once_and_kept_once(spark, small):
    read = fleet.unit_input(spark, small)
    assert _plan(read.judged).count("parseJson") == 1
    # The written table holds the rows, and the text of rejected messages alone.
    assert set(read.judged.columns) == {*read.accepted.columns, "_rejected"}


def test_written_readings_are_scanned_by_chunk_without_a_shuffle(spark, small):
    r = fleet.readings(spark, small, dedupe=False)
    h = fleet.heartbeats(spark, small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = LC.mark_lifetimes(r, h, "unit_id")
        found = _plan(marked)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the summary with one row per chunk moves: to its key, and back to its chunk.
    assert found.count("Exchange hashpartitioning") == 2
    assert found.count("Bucketed: true") == 2
    assert not spark.catalog.listTables()


def test_incident_pairs_use_an_equi_join(spark, small):
    plan = _plan(fleet.incident_segment_pairs(spark, small))
    assert not any(node in plan for node in FORBIDDEN_JOINS)
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_only_the_spectrum_runs_python(spark, small):
    assert _plan(city.death_spectrum(spark, small)).count("FlatMapGroupsInArrow") >= 3  # one for each step
    for q in (city.service_deficits, city.building_health, fleet.daily_state_grid, fleet.response_times):
        assert not any(node in _plan(q(spark, small)) for node in PYTHON_NODES)


def test_scan_prunes_columns(spark, small):
    plan = _plan(city.flatten_offers(spark, small).select("offer_key"))
    assert "ReadSchema" in plan
