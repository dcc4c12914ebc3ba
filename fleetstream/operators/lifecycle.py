"""Silence detection, trips and hospital change histories (batch forms).

The rules are those of the streaming tracker, restated over whole tables:

* **Staleness.** A reading sets its key's ``last_seen`` (milliseconds). At
  each heartbeat ``h``, a key with ``h.ts - last_seen > h.timeout_ms`` gets
  one tombstone at ``h.ts`` and is forgotten until it reports again. A
  reading sorts before a heartbeat with the same time. In batch: the first
  heartbeat that can expire a reading at ``t`` is the first whose running
  maximum of ``ts - timeout`` exceeds ``t``; the reading expires when that
  heartbeat comes before the key's next reading. A key's ``lifetime`` counts
  its earlier tombstones.
* **Trips.** Within a lifetime, the first reading with exactly one patient
  opens a trip; after that a trip is always open. A change to EMERGENCY ends
  the trip (terminal, ``ord`` 0) and opens a new one at the same time; any
  other state change adds a segment (``ord`` 1); a tombstone ends the trip at
  the heartbeat's time (``ord`` 2). A terminal is DESTROYED when the trip's
  last reading was returning and arriving, else STALE.
* **Facilities.** The first reading of a lifetime and every later one whose
  ambulances or truncated position differ from the previous reading are
  emitted; a tombstone emits a zeroed version under the same id.

Readings are shuffled once, by key and chunk of time, and written twice in that
layout: in order, and with their trips. What a chunk needs from others comes from a summary
with one row per chunk, so a key with a huge share of the rows is still spread over many tasks.
Results that only tell when something changed need few of the readings; the others are left out before anything is written.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions.columns import entity_id, iso_instant, trunc_toward_zero
from fleetstream.session import cut_lineage
from fleetstream.functions.names import RETURNING_STATES
from fleetstream.operators.sequence import (CHUNK, chunk_of, partition_by_chunk, with_previous, with_running,
                                            write_by_chunk)

#: Default time chunk for per-key scans. One day keeps the busiest key's chunks small; units report
#: every few minutes to hours, so with shorter chunks the per-chunk summary is nearly as large as the data.
DEFAULT_CHUNK_SECONDS = 86_400
_DAY_MS = 86_400_000
#: Readings look up the heartbeat that outlives them by hour.
_HOUR_MS = 3_600_000
_ORDER = ["_ts", "seq"]


def expiry_steps(heartbeats: DataFrame) -> DataFrame:
    """Intervals ``[lo, hi)`` of reading times (ms) and the heartbeat that expires them.

    Heartbeats are taken in (millisecond, seq) order; ``hi`` is the running
    maximum of ``ts - timeout_ms`` at a heartbeat where it grows, ``lo`` its
    previous value (null for the first). A reading at ``t`` with
    ``lo <= t < hi`` is first outlived by heartbeat ``hb_ms``.
    """
    hb = (heartbeats.select("seq", F.unix_millis("ts").alias("hb_ms"), "timeout_ms")
          .withColumn("_cut", F.col("hb_ms").cast("double") - F.col("timeout_ms"))
          .withColumn(CHUNK, F.floor(F.col("hb_ms") / F.lit(_DAY_MS)).cast("long")))
    order = ["hb_ms", "seq"]
    hb = cut_lineage(hb, "heartbeats")  # each scan goes over them twice
    hb = with_running(hb, [], order, [("_runmax", "max", F.col("_cut"), True)])
    hb = with_previous(hb, [], order, ["_runmax"], "_prev")
    steps = (hb.filter(F.col("_prev").isNull() | (F.col("_runmax") > F.col("_prev._runmax")))
             .select(F.col("_prev._runmax").alias("lo"), F.col("_runmax").alias("hi"), "hb_ms"))
    return cut_lineage(steps, "expiry-steps")


def _attach_expiry(df: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``_hb_ms``: the first heartbeat that would expire each reading, or null."""
    stats = steps.agg(F.count(F.lit(1)).alias("n"), F.min("hi").alias("first_hi")).first()
    if not stats or stats["n"] == 0:
        return df.withColumn("_hb_ms", F.lit(None).cast("long"))
    first_bucket = int(stats["first_hi"] // _HOUR_MS)
    exploded = steps.select(
        "lo", "hi", F.col("hb_ms").alias("_hb_ms"),
        F.explode(F.sequence(F.floor(F.coalesce("lo", "hi") / F.lit(_HOUR_MS)).cast("long"),
                             F.floor(F.col("hi") / F.lit(_HOUR_MS)).cast("long"))).alias("_eb"))
    probe = df.withColumn("_rb", F.greatest(F.floor(F.col("_ms") / F.lit(_HOUR_MS)).cast("long"),
                                            F.lit(first_bucket).cast("long")))
    cond = ((probe["_rb"] == exploded["_eb"])
            & (exploded["lo"].isNull() | (probe["_ms"] >= exploded["lo"]))
            & (probe["_ms"] < exploded["hi"]))
    return probe.join(exploded, cond, "left").drop("_rb", "_eb", "lo", "hi")


def _in_chunk(key: str):
    """Orders the readings of one key within a chunk: all of them, those up to a reading, those before it."""
    whole = Window.partitionBy(key, CHUNK).orderBy(*_ORDER)
    first = Window.unboundedPreceding
    return whole, whole.rowsBetween(first, 0), whole.rowsBetween(first, -1)


def _placed(df: DataFrame) -> DataFrame:
    """Add what follows from a reading's time and ``seq``; written tables leave it out."""
    df = df.withColumns({"_ts": F.unix_micros("ts"), "_ms": F.unix_millis("ts")})
    return df.withColumn("_pos", F.struct(F.col("_ts").alias("t"), F.col("seq").alias("s")))


def _write_placed(df: DataFrame, key: str, name: str) -> DataFrame:
    return _placed(write_by_chunk(df.drop("_ts", "_ms", "_pos"), [key], name))


def _is_turn(turns, opens: Column) -> Column:
    """Whether anything can begin, change or end at a reading.

    That is so at either end of a chunk, on both sides of a silence, where one of the columns ``turns`` changes, and
    where ``opens`` begins to hold. Any lifetime with a reading for which ``opens`` holds thus keeps its first one.
    """
    silence = (F.col("_before._hb_ms") < F.col("_ms")) | (F.col("_hb_ms") < F.col("_next_ms"))
    changes = [F.col(c) != F.col(f"_prev.{c}") for c in turns]
    return (F.col("_prev").isNull() | F.col("_next_ms").isNull()
            | F.coalesce(reduce(or_, changes, silence | (opens & ~F.col("_before.opens"))), F.lit(False)))


def _order_readings(readings: DataFrame, heartbeats: DataFrame, key: str, chunk_seconds: int, prev_cols,
                    opens: Column, turns) -> DataFrame:
    """Readings once per ``seq``, each with its neighbours in the chunk and the heartbeat that outlives it.

    The heartbeat depends only on the reading's own time, so it is looked up before the one
    shuffle, whose layout the written table keeps.
    """
    df = _placed(readings).withColumn(CHUNK, chunk_of(F.col("_ms"), chunk_seconds))
    df = partition_by_chunk(_attach_expiry(df, expiry_steps(heartbeats)), [key])
    whole, _, _ = _in_chunk(key)
    # Repeated deliveries stand next to each other.
    df = df.withColumn("_copied", F.lag("seq").over(whole)).where("_copied IS NULL OR _copied != seq").drop("_copied")
    df = df.withColumns({"_prev": F.lag(F.struct(*prev_cols, "_pos")).over(whole), "_next_ms": F.lead("_ms").over(whole)})
    if turns is not None:
        df = df.withColumn("_before", F.lag(F.struct(opens.alias("opens"), "_hb_ms")).over(whole))
        df = df.where(_is_turn(turns, opens)).drop("_before")
    return _write_placed(df, key, "ordered-readings").withColumn("_opens", opens)


def _expires(next_ms: Column) -> Column:
    return F.col("_hb_ms").isNotNull() & (next_ms.isNull() | (F.col("_hb_ms") < next_ms))


def _carry_lifetimes(ordered: DataFrame, key: str, prev_cols) -> DataFrame:
    """What each chunk needs to know of the chunks around it; one row per key and chunk."""
    last = F.struct(*prev_cols, "_pos")
    gone = F.when(F.col("_hb_ms") < F.col("_next_ms"), F.col("_pos"))  # null for the chunk's last reading
    chunks = ordered.groupBy(key, CHUNK).agg(
        F.max_by(last, "_pos").alias("_last"), F.max_by("_hb_ms", "_pos").alias("_hb_ms"), F.min("_ms").alias("_first_ms"),
        F.count(gone).alias("_gone"), F.max(gone).alias("_gone_at"),
        F.max(F.when(F.col("_opens"), F.col("_pos"))).alias("_opened_at"))
    by_key = Window.partitionBy(key).orderBy(CHUNK)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_after_ms", F.lead("_first_ms").over(by_key))
    chunks = chunks.withColumn("_ends", _expires(F.col("_after_ms")))
    gone_at = F.greatest("_gone_at", F.when(F.col("_ends"), F.col("_last._pos")))
    return chunks.select(
        key, CHUNK, "_after_ms", F.lag("_last").over(by_key).alias("_last_before"),
        F.sum(F.col("_gone") + F.col("_ends").cast("int")).over(earlier).alias("_gone_before"),
        F.max(gone_at).over(earlier).alias("_gone_at_before"), F.max("_opened_at").over(earlier).alias("_opened_at_before"))


def mark_lifetimes(readings: DataFrame, heartbeats: DataFrame, key: str,
                   chunk_seconds: int = DEFAULT_CHUNK_SECONDS, prev_cols=(), opens: Column | None = None,
                   turns=None) -> DataFrame:
    """Readings with ``_expires`` (a tombstone follows), ``_hb_ms`` (its time) and ``lifetime``.

    ``readings`` needs ``key``, ``seq`` and ``ts``; ``heartbeats`` needs ``seq``, ``ts`` and
    ``timeout_ms``. ``lifetime`` counts the key's earlier tombstones. ``_pos`` is a reading's place in
    the order, ``_prev`` holds ``prev_cols`` and ``_pos`` of the key's previous reading, and
    ``_expired_before`` the place of the last one that expired. ``_open_upto`` and ``_open_before`` are the
    places of the last reading for which ``opens`` holds, this one included or not.

    With ``turns``, some of ``prev_cols``, only readings at which something can begin, change or end are
    returned; an ``_open_`` place is then that of any such reading since the last tombstone.
    """
    opens = F.lit(False) if opens is None else opens
    ordered = _order_readings(readings, heartbeats, key, chunk_seconds, prev_cols, opens, turns)
    df = ordered.join(_carry_lifetimes(ordered, key, prev_cols), [key, CHUNK], "left")
    df = df.withColumns({"_prev": F.coalesce("_prev", "_last_before"),
                         "_expires": _expires(F.coalesce("_next_ms", "_after_ms"))})
    _, upto, before = _in_chunk(key)
    expired, opened = F.when(F.col("_expires"), F.col("_pos")), F.when(F.col("_opens"), F.col("_pos"))
    count = F.coalesce("_gone_before", F.lit(0)) + F.count(expired).over(before)
    df = df.withColumns({
        "lifetime": count.cast("int"),
        "_expired_before": F.greatest("_gone_at_before", F.max(expired).over(before)),
        "_open_upto": F.greatest("_opened_at_before", F.max(opened).over(upto)),
        "_open_before": F.greatest("_opened_at_before", F.max(opened).over(before))})
    return df.drop("_opens", "_next_ms", "_after_ms", "_last_before", "_gone_before", "_gone_at_before", "_opened_at_before")


def _with_last(df: DataFrame, key: str, values: dict[str, Column], name: str) -> DataFrame:
    """Write ``df`` with the last non-null of each value: up to a reading, and (``_prev_`` in front) before it."""
    _, upto, before = _in_chunk(key)
    df = df.withColumns({c: F.last(v, True).over(upto) for c, v in values.items()}
                        | {f"_prev_{c}": F.last(v, True).over(before) for c, v in values.items()})
    df = _write_placed(df, key, name)
    earlier = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = df.groupBy(key, CHUNK).agg(F.max_by(F.struct(*values), "_pos").alias("_last"))
    carried = cut_lineage(chunks.select(key, CHUNK, *[
        F.last(f"_last.{c}", True).over(earlier).alias(f"_carried_{c}") for c in values]), f"{name}-carried")
    df = df.join(carried, [key, CHUNK], "left")
    return df.withColumns({p + c: F.coalesce(p + c, f"_carried_{c}") for c in values for p in ("", "_prev_")}).drop(
        *[f"_carried_{c}" for c in values])


def tombstones_of(marked: DataFrame, key: str) -> DataFrame:
    """One row per tombstone: key, lifetime, ts (heartbeat, ms) and last_seen (ms)."""
    return marked.filter("_expires").select(
        key, "lifetime", F.timestamp_millis("_hb_ms").alias("ts"),
        F.timestamp_millis("_ms").alias("last_seen"))


def stale_tombstones(readings: DataFrame, heartbeats: DataFrame,
                     chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Tombstones of silent units: unit_id, lifetime, ts, last_seen."""
    readings = readings.select("seq", "unit_id", "ts")
    return tombstones_of(mark_lifetimes(readings, heartbeats, "unit_id", chunk_seconds, turns=[]), "unit_id")


def _terminal(state: Column, arriving: Column) -> Column:
    return F.when(state.isin(*RETURNING_STATES) & arriving, F.lit("DESTROYED")).otherwise(F.lit("STALE"))


def _trip_id(start: Column, patient: Column) -> Column:
    return F.concat(iso_instant(F.timestamp_millis(F.unix_millis(start))), F.lit("-"), patient.cast("string"))


#: Columns of the readings that trip segments depend on.
SEGMENT_INPUT = ["seq", "unit_id", "ts", "state", "arriving", "patients"]


def track_trips(readings: DataFrame, heartbeats: DataFrame,
                chunk_seconds: int = DEFAULT_CHUNK_SECONDS, turns_only: bool = False) -> DataFrame:
    """Every reading with its trip bookkeeping, or only those at which a trip can start, change or end.

    Adds ``lifetime``, ``_kept`` (the reading belongs to a trip), the start
    flags, the current and previous trip's start and patient, ``track_time``
    and the heartbeat columns. ``trip_segments``, ``tracked_readings`` and
    the trip summaries are projections of this frame. Segments need no more of ``readings`` than
    ``SEGMENT_INPUT``; every further column is written and read along with them.
    """
    key = "unit_id"
    place = [c for c in ("x", "z") if c in readings.columns]
    single = F.when(F.size("patients") == 1, F.col("patients")[0].cast("long"))
    df = mark_lifetimes(readings.withColumn("_single", single), heartbeats, key, chunk_seconds,
                        ["state", "arriving", *place], F.col("_single").isNotNull(), ["state"] if turns_only else None)
    # A reading is kept when a single-patient reading of its lifetime came at or
    # before it; the lifetime starts after the last expiring reading before it.
    after_expiry = F.col("_expired_before").isNull()
    df = df.withColumn("_kept", F.col("_open_upto").isNotNull()
                       & (after_expiry | (F.col("_open_upto") > F.col("_expired_before"))))
    prev_expired = F.col("_prev").isNotNull() & (F.col("_expired_before") == F.col("_prev._pos"))
    prev_same = (F.col("_prev").isNotNull() & ~F.coalesce(prev_expired, F.lit(False))
                 & F.col("_open_before").isNotNull()
                 & (after_expiry | (F.col("_open_before") > F.col("_expired_before"))))
    kept = F.col("_kept")
    df = (df.withColumn("_prev_same", prev_same)
          .withColumn("_is_first", kept & ~F.col("_prev_same"))
          .withColumn("_is_restart", kept & F.col("_prev_same") & (F.col("state") == "EMERGENCY")
                      & (F.col("_prev.state") != "EMERGENCY")))
    df = df.withColumn("_is_start", F.col("_is_first") | F.col("_is_restart"))
    df = df.withColumn("_is_change", kept & F.col("_prev_same") & ~F.col("_is_restart")
                       & (F.col("state") != F.col("_prev.state")))
    df = df.withColumn("_prev", F.col("_prev").dropFields("_pos"))
    df = _with_last(df.drop("_expired_before", "_open_upto", "_open_before"), key, {
        "trip_patient": F.when(F.col("_is_start"), F.col("_single")),
        "track_time": F.when(F.col("_is_start"), F.col("ts"))}, "trips")
    return df.withColumn("trip_id", F.when(kept, _trip_id(F.col("track_time"), F.col("trip_patient"))))


SEGMENT_COLUMNS = ["unit_id", "seq", "ord", "time", "trip_id", "patient", "state"]


def segments_of(tracked: DataFrame) -> DataFrame:
    """Trip segments from :func:`track_trips`: one row per start, change and ending."""
    seg_time = F.timestamp_millis("_ms")

    def seg(ordinal, time, trip_id, patient, state):
        return F.struct(F.lit(ordinal).alias("ord"), time.alias("time"), trip_id.alias("trip_id"),
                        patient.alias("patient"), state.alias("state"))

    restart_end = F.when(F.col("_is_restart"), seg(
        0, seg_time, _trip_id(F.col("_prev_track_time"), F.col("_prev_trip_patient")),
        F.col("_prev_trip_patient"), _terminal(F.col("_prev.state"), F.col("_prev.arriving"))))
    step = F.when(F.col("_is_start") | F.col("_is_change"), seg(
        1, seg_time, F.col("trip_id"), F.col("trip_patient"), F.col("state")))
    stale_end = F.when(F.col("_kept") & F.col("_expires"), seg(
        2, F.timestamp_millis("_hb_ms"), F.col("trip_id"), F.col("trip_patient"),
        _terminal(F.col("state"), F.col("arriving"))))
    segs = F.filter(F.array(restart_end, step, stale_end), lambda s: s.isNotNull())
    return (tracked.filter(F.col("_is_start") | F.col("_is_change") | F.col("_expires"))
            .select("unit_id", "seq", F.explode(segs).alias("s"))
            .select("unit_id", "seq", "s.ord", "s.time", "s.trip_id", "s.patient", "s.state"))


def trip_segments(readings: DataFrame, heartbeats: DataFrame,
                  chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Trip segments: unit_id, seq, ord, time (ms), trip_id, patient, state."""
    return segments_of(track_trips(readings.select(SEGMENT_INPUT), heartbeats, chunk_seconds, turns_only=True))


TRACKED_COLUMNS = ["seq", "time", "unit_id", "speed", "x", "y", "track_time"]


def tracked_of(tracked: DataFrame) -> DataFrame:
    """Readings that belong to a trip, stamped with the time of the reading that opened it."""
    return tracked.filter("_kept").select(
        "seq", F.col("ts").alias("time"), "unit_id", "speed", "x", F.col("z").alias("y"),
        "track_time")


def tracked_readings(readings: DataFrame, heartbeats: DataFrame,
                     chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Tracked readings: seq, time, unit_id, speed, x, y, track_time."""
    return tracked_of(track_trips(readings, heartbeats, chunk_seconds))


FACILITY_CHANGE_COLUMNS = ["facility_id", "seq", "is_stale", "id", "ts", "ambulances", "x", "y"]


def facility_changes(facilities: DataFrame, heartbeats: DataFrame,
                     chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Hospital versions: emitted when first seen, when changed, and zeroed when silent."""
    key = "facility_id"
    df = (facilities.withColumn("_tx", trunc_toward_zero(F.col("x")))
          .withColumn("_tz", trunc_toward_zero(F.col("z"))))
    values = ["ambulances", "_tx", "_tz"]
    df = mark_lifetimes(df, heartbeats, key, chunk_seconds, values, turns=values)
    prev_expired = F.col("_prev").isNotNull() & (F.col("_expired_before") == F.col("_prev._pos"))
    first = F.col("_prev").isNull() | F.coalesce(prev_expired, F.lit(False))
    changed = (first | (F.col("ambulances") != F.col("_prev.ambulances"))
               | (F.col("_tx") != F.col("_prev._tx")) | (F.col("_tz") != F.col("_prev._tz")))
    df = df.withColumn("_first", first).withColumn("_changed", changed)
    df = _with_last(df, key, {"_track_ts": F.when(F.col("_first"), F.col("ts"))}, "hospital-readings")
    ident = entity_id(F.col("_track_ts"), F.col(key))

    def version(stale, ts, amb, x, y):
        return F.struct(F.lit(stale).alias("is_stale"), ts.alias("ts"), amb.alias("ambulances"),
                        x.alias("x"), y.alias("y"))

    versions = F.filter(F.array(
        F.when(F.col("_changed"), version(False, F.col("ts"), F.col("ambulances"), F.col("x"), F.col("z"))),
        F.when(F.col("_expires"), version(True, F.timestamp_millis("_hb_ms"), F.lit(0),
                                          F.lit(0.0), F.lit(0.0)))), lambda s: s.isNotNull())
    return (df.filter(F.col("_changed") | F.col("_expires"))
            .select(key, "seq", ident.alias("id"), F.explode(versions).alias("v"))
            .select(key, "seq", "v.is_stale", "id", "v.ts", "v.ambulances", "v.x", "v.y"))
