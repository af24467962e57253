"""Typed readings out of a VARIANT object, with exact JSON-type checks.

A reading is valid when its identifiers are JSON strings of at most 15
characters, its timestamp is ``y-M-d H:m:s`` text naming a real UTC time, and
each metric is a JSON number (a quoted number or a boolean is not).

The object is parsed once per row with ``from_json`` into a struct whose ten
reading members are VARIANT values: the JSON parser skips every other
member (however large), keeps the last of a repeated name, and each member
keeps its exact JSON type (``schema_of_variant`` gives a short type name).
Everything runs JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enginewatch.config import MAX_ID_LENGTH, METRICS

# Python's strptime("%Y-%m-%d %H:%M:%S") grammar: four-digit year, one or two
# digit fields, whitespace between date and time, nothing else.
_TIME_TEXT = (
    r"^(\d{4})-(1[0-2]|0[1-9]|[1-9])-(3[01]|[12]\d|0[1-9]|[1-9])[ \t\n\r\f\x0B]+"
    r"(2[0-3]|[01]\d|\d):([0-5]\d|\d):([0-5]\d|\d)$"
)



_READING_MEMBERS = ("factory_id", "engine_id", "timestamp") + METRICS
CORRUPT = "_corrupt"

# The reading members as VARIANT fields, plus a column for malformed text.
READING_VARIANTS = (
    "struct<" + ", ".join(f"{m}: variant" for m in _READING_MEMBERS) + f", {CORRUPT}: string>"
)


def parse_members(text: Column) -> Column:
    """The ten reading members of a JSON object text; ``_corrupt`` holds the
    text when it is not valid JSON or not an object."""
    return F.from_json(text, READING_VARIANTS,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def member_types(members: Column) -> Column:
    """Struct of the JSON type names of the ten reading members (STRING,
    BIGINT, DECIMAL(5,2), DOUBLE, BOOLEAN, VOID for null, OBJECT<...>; null
    when the member is absent)."""
    return F.struct(*[F.schema_of_variant(members[m]).alias(m) for m in _READING_MEMBERS])


def is_string_type(type_name: Column) -> Column:
    return F.coalesce(type_name == F.lit("STRING"), F.lit(False))


def is_number_type(type_name: Column) -> Column:
    return F.coalesce(type_name.isin(*_INTEGRAL) | type_name.startswith("DECIMAL("), F.lit(False))


def extract(members: Column) -> Column:
    """All ten reading members as one struct of strings and doubles."""
    return F.struct(
        *[F.try_variant_get(members[m], "$", "string").alias(m) for m in ("factory_id", "engine_id", "timestamp")],
        *[F.try_variant_get(members[m], "$", "double").alias(m) for m in METRICS],
    )


def parse_reading_time(text: Column) -> Column:
    """UTC instant of ``y-M-d H:m:s`` text; null for any other text or an
    impossible date.  Independent of the session time zone."""

    ok = text.rlike(_TIME_TEXT)
    single_spaced = F.regexp_replace(text, r"[ \t\n\r\f\x0B]+", " ")
    ts = F.try_to_timestamp(F.concat(single_spaced, F.lit(" Z")), F.lit("yyyy-M-d H:m:s X"))
    return F.when(ok, ts)


def reading_columns(values: Column) -> list[Column]:
    """The ten typed reading columns from the extracted struct."""
    return [
        values["factory_id"].alias("factory_id"),
        values["engine_id"].alias("engine_id"),
        parse_reading_time(values["timestamp"]).alias("timestamp"),
        *[values[m].alias(m) for m in METRICS],
    ]


def reading_reason(types: Column, values: Column) -> Column:
    """First failing check, or null when valid: bad_id, bad_timestamp, bad_metric.

    ``types`` is the struct of ``member_types``; ``values`` that of ``extract``.
    """
    ids_ok = (
        is_string_type(types["factory_id"]) & is_string_type(types["engine_id"])
        & (F.length(values["factory_id"]) <= MAX_ID_LENGTH)
        & (F.length(values["engine_id"]) <= MAX_ID_LENGTH)
    )
    ts_ok = is_string_type(types["timestamp"]) & parse_reading_time(values["timestamp"]).isNotNull()
    metrics_ok = F.lit(True)
    for m in METRICS:
        metrics_ok = metrics_ok & is_number_type(types[m])
    return (
        F.when(~F.coalesce(ids_ok, F.lit(False)), F.lit("bad_id"))
        .when(~F.coalesce(ts_ok, F.lit(False)), F.lit("bad_timestamp"))
        .when(~metrics_ok, F.lit("bad_metric"))
    )
