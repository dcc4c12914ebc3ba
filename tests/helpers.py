from datetime import datetime, timedelta, timezone

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)

READING_SCHEMA = ("seq long, unit_id long, ts timestamp, speed double, state string, arriving boolean, "
                  "patients array<int>, x double, z double, source int, target int")
HEARTBEAT_SCHEMA = "seq long, ts timestamp, time_per_frame_ms double, timeout_ms double"
FACILITY_SCHEMA = "seq long, facility_id long, ts timestamp, ambulances int, x double, z double"


def minute(m: float) -> datetime:
    return BASE + timedelta(minutes=m)


def heartbeats(spark, beats):
    rows = [(i, minute(m), float(f), max(3_600_000.0, 50.0 * f)) for i, (m, f) in enumerate(beats)]
    return spark.createDataFrame(rows, HEARTBEAT_SCHEMA)


def readings(spark, rows):
    """rows: (unit, minute, state, arriving, patients[, speed, x, z])."""
    out = []
    for i, r in enumerate(rows):
        unit, m, state, arriving, patients = r[:5]
        speed, x, z = (list(r[5:]) + [0.0, 0.0, 0.0])[:3]
        out.append((i, unit, minute(m), float(speed), state, arriving, patients, float(x), float(z), 0, 0))
    return spark.createDataFrame(out, READING_SCHEMA)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
