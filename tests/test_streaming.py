import pytest

from fleetstream.plans import fleet
from fleetstream.streaming import replay


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_replay_delivers_each_offset_once(spark, small):
    got = replay.topic_replay_restart(spark, small, steps=3)
    raw = spark.read.parquet(f"{small}/unit_feed.parquet").dropDuplicates(["msg_offset"])
    assert _same(got.select("msg_offset", "msg_key", "msg_value", "msg_ts"),
                 raw.select("msg_offset", "msg_key", "msg_value", "msg_ts"))


def test_streamed_incident_table_equals_batch(spark, small):
    assert _same(replay.stream_incident_upsert(spark, small, steps=3), fleet.incident_current(spark, small))


def test_streamed_snapshot_equals_batch(spark, small):
    assert _same(replay.stream_latest_snapshot(spark, small, steps=3), fleet.latest_unit_snapshot(spark, small))


def test_dashboard_numbers_match_direct_queries(spark, small):
    from fleetstream.plans import jobs
    got = {r.metric: r.value for r in jobs.dashboard_refresh(spark, small).collect()}
    direct = fleet.response_times(spark, small).first()
    for name in ("dispatch_s", "response_s", "trip_s", "transport_s"):
        a, b = got[name], getattr(direct, name)
        assert (a is None and b is None) or abs(a - b) < 1e-6
    indicators = {r.metric: r.value for r in fleet.current_indicators(spark, small).collect()}
    for name, value in indicators.items():
        assert got[name] == value


def test_streamed_garbage_pairs_are_sound(spark, small):
    from fleetstream.plans import city
    from fleetstream.streaming import services
    streamed = services.stream_garbage_correlation(spark, small, files=4).collect()
    requests = {r.seq: r for r in city.garbage_requests(spark, small).collect()}
    trucks = {r.seq: r for r in city.vehicles(spark, small).filter("service = 'garbage'").collect()}
    assert len({r.seq for r in streamed}) == len(streamed)
    for row in streamed:
        assert row.seq in requests
        if row.vehicle_seq is not None:
            truck = trucks[row.vehicle_seq]
            assert truck.target == row.building
            assert int(truck.ts.timestamp() // 60) * 60 == int(row.window_start.timestamp())


def test_streamed_spectrum_equals_batch(spark, small):
    """With a delay as long as messages are late, every window holds all its samples."""
    from fleetstream.plans import city
    from fleetstream.streaming import spectral
    streamed = spectral.stream_death_spectrum(spark, small, delay_seconds=48 * 3600).collect()
    batch = {(r.window_start, r.k): r for r in city.death_spectrum(spark, small).collect()}
    assert {(r.window_start, r.k) for r in streamed} == set(batch) and len(streamed) == len(batch)
    for r in streamed:
        b = batch[r.window_start, r.k]
        assert r.n == b.n and abs(r.re - b.re) < 1e-6 and abs(r.im - b.im) < 1e-6


@pytest.mark.parametrize("attach", [None, 0, 10**6])
def test_reader_attached_at_the_end_gets_only_what_arrives(spark, small, attach):
    raw = spark.read.parquet(f"{small}/unit_feed.parquet").dropDuplicates(["msg_offset"])
    offsets = sorted(r.msg_offset for r in raw.select("msg_offset").collect())
    limit = offsets[-(-len(offsets) // 2) - 1] if attach is None else attach
    got = replay.topic_start_latest(spark, small, attach, steps=2)
    assert _same(got, raw.where(raw.msg_offset > limit).select(got.columns))


def test_streamed_live_trails_equal_batch(spark, small):
    from fleetstream.streaming import trails
    assert _same(trails.stream_live_trails(spark, small, steps=3), fleet.live_trails(spark, small))
