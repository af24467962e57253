"""The stored tables' contract: fixed types, non-null identifiers of at most
15 characters.

``enforce`` casts a DataFrame to a table's schema (``try_cast``, so a bad
value becomes null instead of failing the job) and names the first broken
rule per row; ``conforming`` and ``violations`` split on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enginewatch.config import MAX_ID_LENGTH, METRICS

RAW_TABLE = {
    "id": "bigint", "factory_id": "string", "engine_id": "string", "timestamp": "timestamp",
    **{m: "double" for m in METRICS},
}
AGGREGATE_TABLE = {
    "id": "bigint", "factory_id": "string", "engine_id": "string", "watermark": "timestamp",
    **{f"avg_{m}": "double" for m in METRICS}, "batch_size": "int",
}
TABLES = {"raw": RAW_TABLE, "aggregate": AGGREGATE_TABLE}
IDENTIFIERS = ("factory_id", "engine_id")


def enforce(df: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Columns of ``table`` in its types and those to ``keep``, plus ``violation`` (null when the row
    conforms): missing_<id>, long_<id>, or bad_<column> for a value that
    does not cast."""
    schema = TABLES[table]
    cols, rule = [], None
    for name, kind in schema.items():
        if name not in df.columns:
            cols.append(F.lit(None).cast(kind).alias(name))
            continue
        cast = F.col(name).try_cast(kind)
        cols.append(cast.alias(name))
        if name in IDENTIFIERS:
            checks = [(cast.isNull(), f"missing_{name}"),
                      (F.length(cast) > MAX_ID_LENGTH, f"long_{name}")]
        else:
            checks = [(F.col(name).isNotNull() & cast.isNull(), f"bad_{name}")]
        for cond, label in checks:
            rule = F.when(cond, F.lit(label)) if rule is None else rule.when(cond, F.lit(label))
    return df.select(*keep, *cols, rule.alias("violation"))


def conforming(df: DataFrame, table: str) -> DataFrame:
    return enforce(df, table).where(F.col("violation").isNull()).drop("violation")


def violations(df: DataFrame, table: str) -> DataFrame:
    return enforce(df, table).where(F.col("violation").isNotNull())


def checked(df: DataFrame, table: str) -> DataFrame:
    """The same columns in the table's types.  A row that breaks the contract fails the
    write, as its insert into a database would."""
    held = enforce(df, table, keep=[c for c in df.columns if c not in TABLES[table]])
    failure = F.raise_error(F.concat(F.lit(f"{table} table: "), "violation"))
    return held.withColumn("engine_id", F.when(F.col("violation").isNull(), F.col("engine_id")).otherwise(failure)).select(*df.columns)
