"""Typing topic messages into rows, and quarantining the ones that fail.

Two readers exist, as the two generations of producers need:

* **strict** readers (units, facilities, incidents, heartbeats) accept a
  message only when its key is a base-10 integer, its body a JSON object, its
  timestamp an ISO UTC instant and every present field of the declared type.
  Missing numbers default to 0, a missing flag to false. Everything else goes
  to a quarantine frame with the first failing reason, in the order of
  ``REJECT_REASONS``.
* **lenient** readers (transfers, vehicles, city metrics) accept any JSON
  object with a valid ``Timestamp`` and read fields by exact name, leaving
  missing or mistyped ones null.

Bodies are parsed once into a VARIANT, and fields are pulled out of it with
native variant expressions, so no Python runs per message. Results keep one
row per ``msg_offset``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.columns import entity_id, marked_json, marked_object, parse_instant, \
    reason_label, vehicle_categories, vehicle_flags
from fleetstream.functions.names import UNIT_STATES
from fleetstream.session import cut_lineage

REJECT_REASONS = ["bad_key", "bad_json", "bad_timestamp", "bad_state", "bad_type",
                  "missing_field"]
REJECT_COLUMNS = ["table_name", "seq", "reason", "msg_key", "msg_value", "msg_ts"]

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_INT_ARRAYS = [f"ARRAY<{t}>" for t in [*_INTEGRAL, "VOID"]]
_INT_KEY_PATTERN = r"^-?[0-9]+\z"


@dataclass
class Ingested:
    """Accepted rows and quarantined messages of one topic."""
    accepted: DataFrame
    rejects: DataFrame
    judged: DataFrame
    split: Callable[[DataFrame], Ingested]

    def parsed_once(self) -> Ingested:
        """The same rows, read from a written table, for jobs that use both sides."""
        return self.split(cut_lineage(self.judged, "judged-messages"))


def _vtype(v: Column, name: str) -> Column:
    """Variant type name of field ``name``: null when absent, VOID when JSON null."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _present(t: Column) -> Column:
    return t.isNotNull() & (t != "VOID")


def _is_number(t: Column) -> Column:
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _is_integral(t: Column) -> Column:
    return t.isin(*_INTEGRAL) | (t.startswith("DECIMAL") & t.endswith(",0)"))


_RAW_TYPES = {"int": "int", "bigint": "bigint", "float": "float", "double": "double",
              "boolean": "boolean", "int_array": "array<int>", "instant": "string", "string": "string"}


def _extract(df: DataFrame, fields) -> DataFrame:
    """Pull each field's variant type name and raw typed value out of ``_v`` once, and judge its type.

    ``fields`` maps wire name to kind. Later projections read these columns instead of
    walking the variant, or reading an instant, again for each check.
    """
    v = F.col("_v")
    cols, good = {}, {}
    for name, kind in fields.items():
        raw = F.try_variant_get(v, f"$.{name}", _RAW_TYPES[kind])
        cols[f"_t_{name}"] = _vtype(v, name)
        cols[f"_r_{name}"] = parse_instant(raw) if kind == "instant" else raw
        good[f"_g_{name}"] = _well_typed(name, kind)
    return df.withColumns(cols).withColumns(good)


def _well_typed(name: str, kind: str) -> Column:
    t, raw = F.col(f"_t_{name}"), F.col(f"_r_{name}")
    if kind in ("int", "bigint"):
        return _is_integral(t) & raw.isNotNull()
    if kind in ("float", "double"):
        return _is_number(t) & raw.isNotNull()
    if kind == "boolean":
        return t == "BOOLEAN"
    if kind == "int_array":
        return t.isin(*_INT_ARRAYS) & raw.isNotNull() & ~F.exists(raw, lambda x: x.isNull())
    if kind == "instant":
        return (t == "STRING") & raw.isNotNull()
    if kind == "string":
        return t == "STRING"
    raise ValueError(kind)


def _typed(name: str, kind: str):
    """(well_typed_or_absent, value, type_name) of one extracted field.

    ``value`` is null when the field is absent, JSON null or of the wrong type.
    """
    t, raw, good = F.col(f"_t_{name}"), F.col(f"_r_{name}"), F.col(f"_g_{name}")
    value = raw.cast("double") if kind in ("float", "double") else raw
    return ~_present(t) | good, F.when(good, value), t


def _parse_body(df: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Parse each body once into ``_v`` (null unless the whole text is one JSON object).

    The parse sits in a generator so that filters on the checks below are not
    pushed beneath it, which would re-parse the body once per check. What the parser made is
    read twice, so it has a generator of its own.
    """
    # Constraint inference over the wide check projections below costs
    # minutes of planning per query and yields no useful filter.
    df.sparkSession.conf.set("spark.sql.constraintPropagation.enabled", "false")
    listed = df.select("*", F.explode(F.array(marked_json(F.col(value_col)))).alias("_listed"))
    return listed.select("*", F.explode(F.array(marked_object(F.col("_listed"), F.col(value_col)))).alias("_v")).drop("_listed")


def _first_reason(checks) -> Column:
    """The first failing check's reason, or null when all pass."""
    out = None
    for reason, failed in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def _judge(df: DataFrame, reason: Column) -> DataFrame:
    """Add ``_reason``, in a generator for the same purpose: filters on it stay above all the checks."""
    return df.select("*", F.explode(F.array(reason)).alias("_reason"))


def _judged(classified: DataFrame, table: str, columns, dedupe: bool) -> Ingested:
    """Both sides of a topic: what the row of each message holds, and the message itself only if it is rejected."""
    bad = F.col("_reason").isNotNull()
    message = F.struct(F.col("msg_offset").alias("seq"), F.col("_reason").alias("reason"), "msg_key", "msg_value", "msg_ts")
    return _split(classified.select(*columns, F.when(bad, message).alias("_rejected")), table, dedupe)


def _split(judged: DataFrame, table: str, dedupe: bool) -> Ingested:
    accepted = judged.where("_rejected IS NULL").drop("_rejected")
    rejects = judged.where("_rejected IS NOT NULL").select(F.lit(table).alias("table_name"), "_rejected.*")
    if dedupe:
        accepted = accepted.dropDuplicates(["seq"])
        rejects = rejects.dropDuplicates(["seq"])
    return Ingested(accepted, rejects, judged, lambda rows: _split(rows, table, dedupe))


def _strict(raw: DataFrame, table: str, fields, out_columns, state_field: str | None,
            dedupe: bool, nullable_instants=()) -> Ingested:
    """Shared strict reader: ``fields`` maps wire name to (kind, default)."""
    wanted = {name: kind for name, (kind, _) in fields.items()}
    if state_field:
        wanted[state_field] = "string"
    df = _extract(_parse_body(raw), wanted)
    v = F.col("_v")
    key = F.col("msg_key")
    cols = {"_key": F.when(key.rlike(_INT_KEY_PATTERN), key.try_cast("long"))}
    type_ok = F.lit(True)
    ts_bad = F.lit(False)
    ts_missing = F.lit(False)
    for name, (kind, default) in fields.items():
        ok, value, t = _typed(name, kind)
        if kind == "instant":
            if name in nullable_instants:
                ts_bad = ts_bad | ~ok
            else:
                ts_bad = ts_bad | (_present(t) & ~ok)
                ts_missing = ts_missing | ~_present(t)
        else:
            type_ok = type_ok & ok
        cols[f"_f_{name}"] = value if default is None else F.coalesce(value, default)
    state_bad = F.lit(False)
    if state_field:
        state = F.col(f"_r_{state_field}")
        cols[f"_f_{state_field}"] = F.when(F.col(f"_g_{state_field}") & state.isin(*UNIT_STATES), state)
        state_bad = F.col(f"_f_{state_field}").isNull()
    reason = _first_reason([
        ("bad_key", F.col("_key").isNull()),
        ("bad_json", v.isNull()),
        ("bad_timestamp", ts_bad),
        ("bad_state", state_bad),
        ("bad_type", ~type_ok),
        ("missing_field", ts_missing),
    ])
    classified = _judge(df.withColumns(cols), reason)
    return _judged(classified, table, out_columns, dedupe)


def ingest_unit_readings(raw: DataFrame, dedupe: bool = True) -> Ingested:
    """Ambulance telemetry to readings.

    Columns: seq, unit_id, ts, speed, state, arriving, patients, x, z, source, target.
    """
    fields = {
        "timestamp": ("instant", None),
        "speed": ("float", F.lit(0.0)),
        "arriving": ("boolean", F.lit(False)),
        "patients": ("int_array", F.array().cast("array<int>")),
        "x": ("float", F.lit(0.0)),
        "z": ("float", F.lit(0.0)),
        "source": ("int", F.lit(0)),
        "target": ("int", F.lit(0)),
    }
    out = [F.col("msg_offset").alias("seq"), F.col("_key").alias("unit_id"),
           F.col("_f_timestamp").alias("ts"), F.col("_f_speed").alias("speed"),
           F.col("_f_state").alias("state"), F.col("_f_arriving").alias("arriving"),
           F.col("_f_patients").alias("patients"), F.col("_f_x").alias("x"),
           F.col("_f_z").alias("z"), F.col("_f_source").alias("source"),
           F.col("_f_target").alias("target")]
    return _strict(raw, "unit_feed", fields, out, "state", dedupe)


def ingest_facility_readings(raw: DataFrame, dedupe: bool = True) -> Ingested:
    """Hospital telemetry to facility readings: seq, facility_id, ts, ambulances, x, z."""
    fields = {
        "timestamp": ("instant", None),
        "ambulances": ("int", F.lit(0)),
        "x": ("float", F.lit(0.0)),
        "z": ("float", F.lit(0.0)),
    }
    out = [F.col("msg_offset").alias("seq"), F.col("_key").alias("facility_id"),
           F.col("_f_timestamp").alias("ts"), F.col("_f_ambulances").alias("ambulances"),
           F.col("_f_x").alias("x"), F.col("_f_z").alias("z")]
    return _strict(raw, "facility_feed", fields, out, None, dedupe)


def ingest_incident_messages(raw: DataFrame, dedupe: bool = True) -> Ingested:
    """Incident messages to incident versions keyed by entity id.

    ``id`` is the report instant and the citizen, so every version of one
    incident shares it; ``y`` holds the body's ``z``; ``amount`` is dropped.
    """
    fields = {
        "timestamp": ("instant", None),
        "enRouteTimestamp": ("instant", None),
        "citizen": ("bigint", F.lit(0).cast("long")),
        "building": ("bigint", F.lit(0).cast("long")),
        "priority": ("int", F.lit(0)),
        "x": ("float", F.lit(0.0)),
        "z": ("float", F.lit(0.0)),
        "amount": ("int", F.lit(0)),
        "isInAmbulance": ("boolean", F.lit(False)),
    }
    out = [F.col("msg_offset").alias("seq"),
           entity_id(F.col("_f_timestamp"), F.col("_f_citizen")).alias("id"),
           F.col("_f_timestamp").alias("time"), F.col("_f_enRouteTimestamp").alias("enroute_time"),
           F.col("_f_citizen").alias("citizen_id"), F.col("_f_building").alias("building_id"),
           F.col("_f_priority").alias("priority"), F.col("_f_isInAmbulance").alias("in_ambulance"),
           F.col("_f_x").alias("x"), F.col("_f_z").alias("y")]
    return _strict(raw, "incident_feed", fields, out, None, dedupe,
                   nullable_instants=("enRouteTimestamp",))


def ingest_heartbeats(raw: DataFrame, dedupe: bool = True, min_timeout_ms: float = 3_600_000.0,
                      min_frames: int = 50) -> Ingested:
    """Clock messages to heartbeats with the staleness timeout each one sets.

    ``timeout_ms = max(min_timeout_ms, min_frames * time_per_frame_ms)``.
    """
    fields = {
        "timestamp": ("instant", None),
        "timePerFrameMillis": ("double", F.lit(0.0)),
    }
    tpf = F.col("_f_timePerFrameMillis")
    out = [F.col("msg_offset").alias("seq"), F.col("_f_timestamp").alias("ts"),
           tpf.alias("time_per_frame_ms"),
           F.greatest(F.lit(float(min_timeout_ms)), tpf * F.lit(float(min_frames))).alias("timeout_ms")]
    return _strict(raw, "clock_feed", fields, out, None, dedupe)


def _lenient_base(raw: DataFrame, fields=None):
    wanted = {"Timestamp": "instant", **(fields or {})}
    df = _extract(_parse_body(raw), wanted)
    v = F.col("_v")
    ok, ts, t = _typed("Timestamp", "instant")
    reason = _first_reason([
        ("bad_json", v.isNull()),
        ("bad_timestamp", _present(t) & ~ok),
        ("missing_field", ~_present(t)),
    ])
    return df, v, ts, reason


def _json_key(key_col: str = "msg_key") -> Column:
    kv = F.try_parse_json(F.col(key_col))
    t = F.schema_of_variant(F.variant_get(kv, "$.Key", "variant"))
    return F.when(_is_integral(t), F.try_variant_get(kv, "$.Key", "bigint"))


def ingest_transfers(raw: DataFrame, dedupe: bool = True) -> Ingested:
    """Transfer offers, read leniently, with the reason labelled.

    Columns: seq, slot_key, ts, active, priority, amount, x, z, reason_code,
    reason, building, vehicle, citizen.
    """
    kinds = {"Active": "boolean", "Priority": "int", "Amount": "int", "PositionEastward": "int",
             "PositionNorthward": "int", "Reason": "bigint", "Building": "int", "Vehicle": "int",
             "Citizen": "bigint"}
    df, v, ts, reason = _lenient_base(raw, kinds)

    def field(name, kind):
        return _typed(name, kind)[1]

    code = field("Reason", "bigint")
    out = [F.col("msg_offset").alias("seq"), _json_key().alias("slot_key"), ts.alias("ts"),
           field("Active", "boolean").alias("active"), field("Priority", "int").alias("priority"),
           field("Amount", "int").alias("amount"), field("PositionEastward", "int").alias("x"),
           field("PositionNorthward", "int").alias("z"), code.alias("reason_code"),
           reason_label(code).alias("reason"), field("Building", "int").alias("building"),
           field("Vehicle", "int").alias("vehicle"), field("Citizen", "bigint").alias("citizen")]
    classified = _judge(df, reason)
    return _judged(classified, "transfer_feed", out, dedupe)


def ingest_vehicles(raw: DataFrame, dedupe: bool = True) -> Ingested:
    """Service vehicle messages, read leniently, with both bit sets decoded.

    ``service`` is the last part of the topic name; ``capacity`` is the
    load size garbage trucks report, 0 when absent.
    """
    kinds = {"Speed": "double", "PositionEastward": "double", "PositionNorthward": "double",
             "Source": "int", "Target": "int", "TransferSize": "int", "VehicleCategory": "bigint",
             "Flags": "bigint"}
    df, v, ts, reason = _lenient_base(raw, kinds)

    def field(name, kind):
        return _typed(name, kind)[1]

    category = field("VehicleCategory", "bigint")
    flags = field("Flags", "bigint")
    out = [F.col("msg_offset").alias("seq"),
           F.element_at(F.split(F.col("msg_topic"), r"\."), -1).alias("service"),
           _json_key().alias("vehicle_id"), ts.alias("ts"),
           field("Speed", "double").alias("speed"), field("PositionEastward", "double").alias("x"),
           field("PositionNorthward", "double").alias("z"), field("Source", "int").alias("source"),
           field("Target", "int").alias("target"),
           F.coalesce(field("TransferSize", "int"), F.lit(0)).alias("capacity"),
           vehicle_categories(F.coalesce(category, F.lit(0))).alias("categories"),
           vehicle_flags(F.coalesce(flags, F.lit(0))).alias("flags")]
    classified = _judge(df, reason)
    return _judged(classified, "vehicle_feed", out, dedupe)


CITY_METRICS = {"deaths": "Deaths", "births": "Births", "population": "Population", "sick": "Sick"}


def _count_value(name: str):
    """A count field as a long: a JSON number, cut to its whole part, or text holding an integer."""
    t = F.col(f"_t_{name}")
    text = F.col(f"_r_{name}")
    value = (F.when(_is_integral(t), text.try_cast("long"))
             .when(_is_number(t), text.try_cast("double").try_cast("long"))
             .when((t == "STRING") & text.rlike(r"^-?[0-9]+\z"), text.try_cast("long")))
    return value, t


def ingest_city_metrics(raw: DataFrame, dedupe: bool = True) -> Ingested:
    """City messages to the death series: seq, ts, deaths.

    A message is kept when its ``Deaths`` is a number or text holding an integer.
    """
    df, v, ts, reason = _lenient_base(raw, {"Deaths": "string"})
    deaths, t = _count_value("Deaths")
    reason = reason.when(~_present(t), F.lit("missing_field")).when(deaths.isNull(), F.lit("bad_type"))
    out = [F.col("msg_offset").alias("seq"), ts.alias("ts"), deaths.alias("deaths")]
    classified = _judge(df, reason)
    return _judged(classified, "city_feed", out, dedupe)


def city_metric_samples(raw: DataFrame) -> DataFrame:
    """Every convertible city metric of every accepted message, keyed by metric name.

    Columns: metric, seq, ts, value. One row per (message, metric) present.
    """
    df, v, ts, reason = _lenient_base(raw, {wire: "string" for wire in CITY_METRICS.values()})
    samples = F.array(*[
        F.struct(F.lit(metric).alias("metric"), _count_value(wire)[0].alias("value"))
        for metric, wire in CITY_METRICS.items()])
    return (df.filter(reason.isNull())
            .select(F.col("msg_offset").alias("seq"), ts.alias("ts"), F.explode(samples).alias("s"))
            .filter(F.col("s.value").isNotNull())
            .select("s.metric", "seq", "ts", F.col("s.value").alias("value"))
            .dropDuplicates(["metric", "seq"]))
