"""Signed feed lines: parse, completeness, canonical payload, signature check.

A feed line is UTF-8 JSON ``{"data": {reading}, "signature": "<base64>"}``.
One Arrow UDF examines every line once (parse, completeness, canonical
text); a second verifies signatures only where the cheap checks passed.
Both never raise: a malformed line gets an outcome, not an exception.

Outcomes, first that applies: unparseable, incomplete, bad_signature,
unroutable, valid.  Empty lines get none.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from enginewatch.functions import jsontext
from enginewatch.functions.rsapss import Verifier

ENVELOPE = T.StructType([
    T.StructField("parsed", T.BooleanType()),
    T.StructField("has_data", T.BooleanType()),
    T.StructField("has_signature", T.BooleanType()),
    T.StructField("data_json", T.StringType()),
    T.StructField("signature", T.StringType()),
    T.StructField("signature_is_text", T.BooleanType()),
    T.StructField("complete", T.BooleanType()),
    T.StructField("factory_id", T.StringType()),
])


def _encodable(text: str) -> bool:
    """Whether text can be stored as UTF-8 (JSON escapes may name half characters)."""
    try:
        text.encode()
    except UnicodeEncodeError:
        return False
    return True


def examine_line(raw) -> dict:
    """The fields of ``ENVELOPE`` for one line."""
    value = jsontext.parse_line(raw)
    if jsontext.is_missing(value) or not isinstance(value, dict):
        return {"parsed": False, "has_data": None, "has_signature": None, "data_json": None,
                "signature": None, "signature_is_text": None, "complete": False,
                "factory_id": None}
    has_data, has_sig = "data" in value, "signature" in value
    data, sig = value.get("data"), value.get("signature")
    factory = data.get("factory_id") if isinstance(data, dict) else None
    is_text = isinstance(sig, str) and _encodable(sig)
    return {
        "parsed": True,
        "has_data": has_data,
        "has_signature": has_sig,
        "data_json": jsontext.canonical(data) if has_data else None,
        "signature": sig if is_text else (None if sig is None else jsontext.canonical(sig)),
        "signature_is_text": is_text,
        "complete": jsontext.truthy(data) and jsontext.truthy(sig),
        "factory_id": factory if isinstance(factory, str) and _encodable(factory) else None,
    }


@pandas_udf(ENVELOPE)
def examine_lines(lines: pd.Series) -> pd.DataFrame:
    """Per line: parse result, member presence, canonical data text,
    signature text, completeness and the routing factory."""
    return pd.DataFrame([examine_line(raw) for raw in lines], columns=ENVELOPE.fieldNames())


@pandas_udf(T.StringType())
def _without_constants(texts: pd.Series) -> pd.Series:
    return texts.map(jsontext.without_constants, na_action="ignore")


def standard_json(payload: Column) -> Column:
    """The payload with null for NaN and Infinity, which only Python's JSON has."""
    return F.when(payload.rlike("NaN|Infinity"), _without_constants(payload)).otherwise(payload)


def verify_udf(public_pem: str):
    @pandas_udf(T.BooleanType())
    def verify(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        verifier = Verifier(public_pem)
        for payloads, signatures in batches:
            out = []
            for payload, sig in zip(payloads, signatures):
                if payload is None or sig is None:
                    out.append(None)
                else:
                    out.append(verifier.verify_base64(payload.encode("utf-8"), sig))
            yield pd.Series(out, dtype="object")

    return verify.asNondeterministic()


def examine(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-empty lines with the ``env`` struct of ``examine_lines``."""
    return lines.where(F.length(F.col(line_col)) > 0).withColumn("env", examine_lines.asNondeterministic()(F.col(line_col)))


def parsed_envelopes(lines: DataFrame) -> DataFrame:
    """Lines that are UTF-8 JSON objects, split into data and signature."""
    env = examine(lines)
    return env.where(F.col("env.parsed")).select(
        "line_id",
        F.col("env.has_data").alias("has_data"),
        F.col("env.has_signature").alias("has_signature"),
        F.col("env.data_json").alias("data_json"),
        F.col("env.signature").alias("signature"),
    )


def complete_envelopes(lines: DataFrame) -> DataFrame:
    env = examine(lines)
    return env.where(F.col("env.complete")).select(
        "line_id", F.col("env.data_json").alias("data_json"), F.col("env.signature").alias("signature")
    )


def canonical_payloads(lines: DataFrame) -> DataFrame:
    env = complete_envelopes(lines)
    return env.select(
        "line_id",
        F.col("data_json").alias("payload"),
        F.octet_length("data_json").cast("int").alias("payload_bytes"),
        F.sha2(F.col("data_json"), 256).alias("payload_sha256"),
    )


def with_verdict(examined: DataFrame, public_pem: str) -> DataFrame:
    """Add ``valid_signature`` (null unless the envelope is complete with a
    text signature) and ``outcome``."""
    complete = F.col("env.complete")
    text_sig = F.col("env.signature_is_text")
    verify = verify_udf(public_pem)
    checked = verify(
        F.when(complete & text_sig, F.col("env.data_json")),
        F.when(complete & text_sig, F.col("env.signature")),
    )
    return with_outcome(examined, checked)


def with_outcome(examined: DataFrame, checked: Column) -> DataFrame:
    """Add ``valid_signature`` and ``outcome``, given the result of the signature check
    (null where there was nothing to check)."""
    complete = F.col("env.complete")
    df = examined.withColumn("valid_signature", F.when(complete, F.coalesce(checked, F.lit(False))))
    outcome = (
        F.when(~F.col("env.parsed"), F.lit("unparseable"))
        .when(~complete, F.lit("incomplete"))
        .when(~F.col("valid_signature"), F.lit("bad_signature"))
        .when(F.col("env.factory_id").isNull(), F.lit("unroutable"))
        .otherwise(F.lit("valid"))
    )
    return df.withColumn("outcome", outcome)


def classify_lines(lines: DataFrame, public_pem: str) -> DataFrame:
    """Every non-empty line with its verification outcome and the fields the
    later steps need (topic, payload)."""
    judged = with_verdict(examine(lines), public_pem)
    topic = F.when(F.col("outcome") == "valid", F.col("env.factory_id"))
    return judged.select(
        "*", topic.alias("topic"), F.col("env.data_json").alias("payload"),
    )


def encode_message(payload: Column) -> Column:
    """Topic message bytes: the payload written once more as a JSON string.

    The payload is Python JSON text, hence pure ASCII, so only backslash and
    quote need escaping; the result is exactly Python's ``json.dumps``.
    """
    escaped = F.replace(F.replace(payload, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    return F.concat(F.lit('"'), escaped, F.lit('"')).cast("binary")
