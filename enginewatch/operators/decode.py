"""Topic messages to readings (the consumer's decode step).

A topic message's value is UTF-8 text of a JSON string whose content is the
reading's JSON object (the reading is encoded twice).  ``decode_messages``
gives every message either a typed reading or the first reason it cannot be
stored; nothing raises, so one bad message never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enginewatch.config import METRICS
from enginewatch.functions import readings as R

# JSON whitespace only (space, tab, newline, carriage return).  One string, with
# no control characters and no quote but escaped ones.
_QUOTED = r"""(?s)^[ \t\n\r]*+"[^"\\\x00-\x1F]*+(?:\\.[^"\\\x00-\x1F]*+)*+"[ \t\n\r]*+\z"""
_FLAT = r"^[^{}]*+\{[^{}]*+\}[^{}]*+\z"
_BRACED = r"(?s)^[ \t\n\r]*\{.*\}[ \t\n\r]*$"

READING_COLUMNS = ("factory_id", "engine_id", "timestamp") + METRICS


def utf8_text(value: Column) -> Column:
    """The bytes as text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def single_value(text: Column) -> Column:
    """Whether braced text is one JSON value with nothing after it.

    Spark's parsers stop after the first value.  Text with one pair of braces has
    no room for a second object; other text must be the only member of an object
    and of an array built around it, which no trailing text satisfies at once.
    """
    member = F.json_object_keys(F.concat(F.lit('{"r":'), text, F.lit("}"))) == F.array(F.lit("r"))
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return text.rlike(_FLAT) | F.coalesce(member & element, F.lit(False))


def inner_object(text: Column) -> Column:
    """The reading members of the JSON object carried inside a JSON string,
    as a struct of VARIANT values, or null.

    The outer text must be one JSON string and its content one JSON object;
    a singly encoded object fails.  The quote and brace frames exclude other
    JSON values and trailing text the lenient parsers would skip.
    """
    content = F.get_json_object(text, "$")
    members = R.parse_members(content)
    ok = (
        text.rlike(_QUOTED) & content.isNotNull() & content.rlike(_BRACED)
        & members.isNotNull() & members[R.CORRUPT].isNull() & single_value(content)
    )
    return F.when(ok, members)


def decode_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason`` (null when accepted) and the ten reading columns.

    Reasons, first that applies: not_utf8, not_json, bad_id, bad_timestamp,
    bad_metric.  All work is built-in expressions inside one projection.
    """
    text = utf8_text(F.col(value_col))
    staged = messages.withColumn("_text", text).withColumn("_obj", inner_object(F.col("_text")))
    obj = F.col("_obj")
    staged = staged.withColumn("_schema", R.member_types(obj)).withColumn("_vals", R.extract(obj))
    reason = (
        F.when(F.col("_text").isNull(), F.lit("not_utf8"))
        .when(obj.isNull(), F.lit("not_json"))
        .otherwise(R.reading_reason(F.col("_schema"), F.col("_vals")))
    )
    decoded = staged.select("*", reason.alias("_reason"), *R.reading_columns(F.col("_vals")))
    # The parse is referenced by every check and column; within one
    # projection Spark evaluates it once.  A filter on ``reason`` would be
    # pushed below that projection with the parse substituted into it many
    # times over, so ``reason`` comes out of a one-element generator, which
    # filters cannot cross.
    decoded = decoded.select("*", F.explode(F.array(F.col("_reason"))).alias("reason"))
    return decoded.drop("_text", "_obj", "_schema", "_vals", "_reason")


def accepted_readings(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages that become stored readings, with the typed reading columns."""
    return decode_messages(messages, value_col).where(F.col("reason").isNull()).drop("reason")


def rejected_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages that cannot be stored, with the first failing reason."""
    decoded = decode_messages(messages, value_col)
    return decoded.where(F.col("reason").isNotNull()).drop(*READING_COLUMNS)
