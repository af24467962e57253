"""Stored readings to signed feed lines (for replay or re-publication)."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from enginewatch.config import METRICS
from enginewatch.functions.rsapss import Signer

SIGNED = T.StructType([
    T.StructField("payload", T.StringType()),
    T.StructField("line", T.StringType()),
])

FLOAT_METRICS = METRICS[:-1]


def _reading(row: tuple) -> dict:
    factory, engine, ts, *values = row
    reading = {"factory_id": factory, "engine_id": engine, "timestamp": ts}
    for name, v in zip(FLOAT_METRICS, values[:-1]):
        reading[name] = float(v)
    rpm = float(values[-1])
    reading["rpm"] = int(rpm) if rpm.is_integer() else rpm
    return reading


def _sign_udf(private_pem: str):
    @pandas_udf(SIGNED)
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signer = Signer(private_pem)
        for batch in batches:
            payloads, lines = [], []
            for row in batch.itertuples(index=False, name=None):
                reading = _reading(row)
                payload = json.dumps(reading)
                signature = signer.sign_base64(payload.encode("utf-8"))
                payloads.append(payload)
                lines.append(json.dumps({"data": reading, "signature": signature}))
            yield pd.DataFrame({"payload": payloads, "line": lines})

    return sign.asNondeterministic()


def sign_readings(raw: DataFrame, private_pem: str) -> DataFrame:
    """One signed envelope line per complete stored reading.

    Members in wire order; time as UTC ``yyyy-MM-dd HH:mm:ss``; six metrics
    as floats and rpm as an integer when whole.  The signature is
    RSASSA-PSS over the payload's UTF-8 bytes, randomised per row.
    """
    ok = F.col("timestamp").isNotNull()
    for m in METRICS:
        ok = ok & F.col(m).isNotNull()
    rows = raw.where(ok)
    ts = F.date_format(F.col("timestamp"), "yyyy-MM-dd HH:mm:ss")
    signed = _sign_udf(private_pem)(
        F.struct(F.col("factory_id"), F.col("engine_id"), ts.alias("ts"), *[F.col(m) for m in METRICS])
    )
    out = rows.select("id", signed.alias("s"))
    return out.select("id", F.col("s.payload").alias("payload"), F.col("s.line").alias("line"))
