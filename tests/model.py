"""Plain restatement of the tracking rules for small inputs, to compare the Spark forms with.

A key's readings are cut into lifetimes, each lifetime into trips, and a trip's segments are
read off its states.
"""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import pairwise


def to_micros(ts: datetime) -> int:
    delta = ts.replace(tzinfo=timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def millis(row: dict) -> int:
    return to_micros(row["ts"]) // 1000


def lifetimes(readings: list[dict], heartbeats: list[dict]) -> list[tuple[list[dict], int | None]]:
    """Readings between silences, each with the time of the heartbeat that noticed the silence, if any."""
    rows = sorted(readings, key=lambda r: (to_micros(r["ts"]), r["seq"]))
    beats = sorted((millis(h), h["seq"], h["timeout_ms"]) for h in heartbeats)
    found: list[tuple[list[dict], int | None]] = []
    current: list[dict] = []
    for row, following in pairwise([*rows, None]):
        current.append(row)
        seen = millis(row)
        noticed = next((at for at, _, timeout in beats if at - seen > timeout), None)
        silent = noticed is not None and (following is None or noticed < millis(following))
        if silent or following is None:
            found.append((current, noticed if silent else None))
            current = []
    return found


def trips_of(lifetime: list[dict]) -> list[tuple[int, list[dict]]]:
    """Trips of one lifetime as (patient, readings); readings before the first known patient belong to none."""
    known = [i for i, r in enumerate(lifetime) if len(r["patients"] or []) == 1]
    rows = lifetime[known[0]:] if known else []
    starts = [i for i, r in enumerate(rows)
              if i == 0 or r["state"] == "EMERGENCY" != rows[i - 1]["state"]]
    trips: list[tuple[int, list[dict]]] = []
    for start, stop in pairwise([*starts, len(rows)]):
        own = rows[start]["patients"] or []
        trips.append((own[0] if len(own) == 1 else trips[-1][0], rows[start:stop]))
    return trips


def model_trips(readings: list[dict], heartbeats: list[dict]) -> tuple[list[dict], list[dict], list[dict]]:
    """Tombstones, segments and tracked readings of one unit."""
    tombs, segments, tracked = [], [], []
    for number, (lifetime, noticed) in enumerate(lifetimes(readings, heartbeats)):
        if noticed is not None:
            tombs.append({"lifetime": number, "ts_ms": noticed, "last_seen_ms": millis(lifetime[-1])})
        trips = trips_of(lifetime)
        for place, (patient, rows) in enumerate(trips):
            changes = [r for i, r in enumerate(rows) if i == 0 or r["state"] != rows[i - 1]["state"]]
            ends = [(r["seq"], 1, millis(r), r["state"]) for r in changes]
            last = rows[-1]
            over = "DESTROYED" if last["arriving"] and last["state"].startswith("RETURN_") else "STALE"
            if place + 1 < len(trips):
                successor = trips[place + 1][1][0]
                ends.append((successor["seq"], 0, millis(successor), over))
            elif noticed is not None:
                ends.append((last["seq"], 2, noticed, over))
            segments += [{"seq": seq, "ord": order, "time_ms": at, "state": state, "patient": patient,
                          "start_ms": millis(rows[0])} for seq, order, at, state in ends]
            tracked += [{"seq": r["seq"], "track_time": rows[0]["ts"], "lifetime": number} for r in rows]
    return tombs, segments, tracked


def model_facility(readings: list[dict], heartbeats: list[dict]) -> list[dict]:
    """Versions of one hospital: its first reading, those that differ from the one before, and silences."""
    versions = []
    for lifetime, noticed in lifetimes(readings, heartbeats):
        seen = [(r["ambulances"], int(r["x"]), int(r["z"])) for r in lifetime]
        versions += [{"seq": r["seq"], "is_stale": False, "ts_ms": millis(r), "ambulances": r["ambulances"]}
                     for i, r in enumerate(lifetime) if i == 0 or seen[i] != seen[i - 1]]
        if noticed is not None:
            versions.append({"seq": lifetime[-1]["seq"], "is_stale": True, "ts_ms": noticed, "ambulances": 0})
    return versions
