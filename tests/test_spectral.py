from datetime import datetime, timedelta

import numpy as np

from fleetstream.operators import spectral as SP


def _windows(spark, values):
    start = datetime(1970, 1, 1) + timedelta(days=365 * 60)
    rows = [(i, start + timedelta(days=i), v) for i, v in enumerate(values)]
    samples = spark.createDataFrame(rows, "seq long, ts timestamp, deaths long")
    windows = SP.sliding_windows(samples)
    first = windows.agg({"window_start": "max"}).first()[0]
    return windows.filter(windows.window_start == first)


def test_golden_spectrum_both_modes(spark):
    w = _windows(spark, [10, 12, 11, 15, 14])
    first = {r.k: complex(r.re, r.im) for r in SP.spectrum(SP.detrended_windows(w, mode="first")).collect()}
    assert np.allclose([first[k] for k in range(3)], [12, -3 + 3j, 2])
    diff = {r.k: complex(r.re, r.im) for r in SP.spectrum(SP.detrended_windows(w, mode="diff")).collect()}
    assert np.allclose([diff[k] for k in range(3)], [4, -2, 8])
    row = SP.spectrum(SP.detrended_windows(w)).filter("k = 1").first()
    assert row.n == 4 and abs(row.freq_per_day - 1 / 3650) < 1e-15 and row.period_days == 3650 / 4


def test_spectrum_matches_direct_sum(spark):
    vals = [3, 8, 1, 9, 4, 4, 7]
    w = _windows(spark, vals)
    x = np.array(vals[1:], dtype=float) - vals[0]
    n = len(x)
    for r in SP.spectrum(SP.detrended_windows(w)).collect():
        j = np.arange(n)
        direct = np.sum(x * np.exp(-2j * np.pi * j * r.k / n))
        assert abs(direct - complex(r.re, r.im)) < 1e-9


def test_each_sample_in_ten_windows(spark):
    rows = [(0, datetime(2032, 6, 1), 5)]
    w = SP.sliding_windows(spark.createDataFrame(rows, "seq long, ts timestamp, deaths long"))
    assert w.count() == 10
    assert SP.detrended_windows(w).count() == 0


def test_keyed_series_and_more_parts(spark, monkeypatch):
    """Two series of uneven length, one with a sample on each edge of its windows."""
    monkeypatch.setattr(SP, "PART_VALUES", 64)
    rng = np.random.default_rng(2)
    start = datetime(1970, 1, 1) + timedelta(days=365 * 60)
    series = {"a": rng.integers(0, 50, 333).tolist(), "b": [4, 1]}
    rows = [(m, i, start + timedelta(days=3 * i), v) for m, vs in series.items() for i, v in enumerate(vs)]
    samples = spark.createDataFrame(rows, "metric string, seq long, ts timestamp, value long")
    windows = SP.sliding_windows(samples, ["metric"], window_days=730)
    for mode in ("first", "diff"):
        found = {}
        for r in SP.spectrum(SP.detrended_windows(windows, "value", mode, ["metric"]), ["metric"], 730).collect():
            found.setdefault((r.metric, r.window_start), {})[r.k] = complex(r.re, r.im)
        expected = {}
        for k in range(50, 70):
            begin = datetime(1970, 1, 1) + timedelta(days=365 * k)
            for m in series:
                x = np.array([r[3] for r in rows if r[0] == m and begin <= r[2] < begin + timedelta(days=730)], float)
                if len(x) > 1:
                    expected[m, begin] = np.fft.rfft(x[1:] - x[0] if mode == "first" else np.diff(x))
        assert set(found) == set(expected)
        for key, values in expected.items():
            assert np.allclose([found[key][k] for k in range(len(values))], values, atol=1e-8) and len(found[key]) == len(values)
