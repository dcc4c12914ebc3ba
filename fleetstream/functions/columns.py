"""Scalar column work: ids, instants, buckets, enum labels and bit sets.

All of these are native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetstream.functions.names import (NO_REASON, TRANSFER_REASONS, VEHICLE_CATEGORIES,
                                         VEHICLE_FLAGS)

#: An ISO-8601 UTC instant as the producers write it: seconds always present,
#: up to nine fraction digits, and a trailing Z.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """ISO UTC text to a timestamp cut to microseconds; null when not an instant."""
    text = _col(text)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def micros_of_second(ts) -> Column:
    return F.pmod(F.unix_micros(_col(ts)), F.lit(1_000_000))


def truncate_to_millis(ts) -> Column:
    """A timestamp cut down to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(_col(ts)))


def iso_instant(ts) -> Column:
    """An instant as ISO text with 0, 3 or 6 fraction digits, the shortest exact one."""
    ts = _col(ts)
    micros = micros_of_second(ts)
    fraction = (F.when(micros == 0, F.lit(""))
                .when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("long").cast("string"), 3, "0")))
                .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z"))


def iso_instant_trimmed(ts) -> Column:
    """An instant as ISO text with trailing fraction zeros dropped."""
    ts = _col(ts)
    micros = micros_of_second(ts)
    digits = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    fraction = F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), digits))
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("Z"))


def entity_id(ts, ident) -> Column:
    """``<ISO instant>-<id>``: a reused id starting again gets a new entity."""
    return F.concat(iso_instant(ts), F.lit("-"), _col(ident).cast("string"))


def bucket(ts, unit: str) -> Column:
    """Floor an instant to the hour or the day (UTC)."""
    return F.date_trunc(unit, _col(ts))


def _literal_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def reason_label(code) -> Column:
    """Transfer reason name for a code; unknown codes and 255 are NONE."""
    code = _col(code)
    names = _literal_array(TRANSFER_REASONS)
    in_range = code.between(0, len(TRANSFER_REASONS) - 1)
    return F.when(in_range, F.element_at(names, (code + 1).cast("int"))).otherwise(F.lit(NO_REASON))


def _bit_names(mask, names, always_first: bool) -> Column:
    mask = _col(mask).cast("long")
    arr = _literal_array(names)
    first = F.lit(1) if always_first else F.lit(0)
    return F.filter(arr, lambda n, i: ((i == 0) & (first == 1)) | (F.bit_get(mask, i) == 1))


def vehicle_categories(mask, exact: bool = False) -> Column:
    """Names of the set category bits in bit order; NONE is always listed unless ``exact``."""
    return _bit_names(mask, VEHICLE_CATEGORIES, not exact)


def vehicle_flags(mask, exact: bool = False) -> Column:
    """Names of the set flag bits in bit order; CREATED is always listed unless ``exact``."""
    return _bit_names(mask, VEHICLE_FLAGS, not exact)


def pack_flags(lo, hi) -> Column:
    """Two 32-bit flag words to one long; the low word is taken unsigned."""
    low = _col(lo).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(_col(hi).cast("long"), 32).bitwiseOR(low)


def vehicle_speed(vx, vy, vz) -> Column:
    """Velocity per frame to displayed speed: magnitude times 6.25."""
    vx, vy, vz = (_col(c).cast("double") for c in (vx, vy, vz))
    return F.sqrt(vx * vx + vy * vy + vz * vz) * F.lit(6.25)


def trunc_toward_zero(x) -> Column:
    x = _col(x)
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))


def marked_json(text: Column) -> Column:
    """Variant of a text in braces, as the first item of a list that ends with a hash of the text; else null."""
    return F.when(text.rlike(r"(?s)^\s*\{.*\}\s*\z"), F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))))


def marked_object(listed: Column, text: Column) -> Column:
    """The object in :func:`marked_json` of a text if the whole text is one JSON object, else null.

    The parser ignores what follows a complete value. So the text is parsed as the first of two
    items of a list; the second, a hash of the text, is only found there if nothing ended the list early
    or came between. An object that names a field twice gives null: which of the two
    values is meant can't be told.
    """
    return F.when(F.try_variant_get(listed, "$[1]", "bigint") == F.xxhash64(text), F.try_variant_get(listed, "$[0]", "variant"))


def json_object(text: Column) -> Column:
    """Variant of a text that is one whole JSON object, else null."""
    return marked_object(marked_json(text), text)
