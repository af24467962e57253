"""Writers for the stored tables.

Tables are Parquet folders.  Appends that need row ids take them from one
range-partitioned sort: ``monotonically_increasing_id`` over sorted
partitions increases with the sort order, so ids are unique and increase in
arrival order without any single-partition step.  New ids start above the
greatest id already stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enginewatch import session


#: Characters of a value that the name of its folder holds.
FOLDER_NAME = 40


def max_id(spark: SparkSession, path: str, id_col: str = "id") -> int:
    """Greatest stored id, or -1 for a missing or empty table."""
    if not session.path_exists(spark, path):
        return -1
    row = spark.read.schema(f"{id_col} long").parquet(path).agg(F.max(id_col).alias("m")).collect()[0]
    return -1 if row["m"] is None else int(row["m"])


def with_row_ids(df: DataFrame, order: Sequence[str], start: int, id_col: str = "id",
                 spacing: int = 1 << 33, parts: int | None = None) -> DataFrame:
    """Add unique ids >= start that increase with ``order``.

    Each partition of the sorted rows has ``spacing`` ids to itself.  Where the
    number of rows is known, pass it: small batches then use up few ids.  ``parts``
    is the number of those partitions, by default that of any sort.
    """
    ordered = df.orderBy(*order) if parts is None else df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()  # partition in the upper bits, position in the lower 33
    ids = F.lit(start) + F.shiftright(place, 33) * F.lit(spacing) + place.bitwiseAND((1 << 33) - 1)
    return ordered.select(ids.alias(id_col), *df.columns)


def with_gapless_ids(rows: DataFrame, order: Sequence[str], stretch: Column, start: int = 0, id_col: str = "id") -> DataFrame:
    """Number rows from ``start`` in order, without gaps.

    ``stretch`` numbers parts of the order, such as its hours.  Each part is sorted on its
    own, and the counts of the parts before it say where its ids begin.  The rows
    are read twice, so stage costly ones.
    """
    marked = rows.withColumn("_stretch", stretch)
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)  # over one row per part
    firsts = marked.groupBy("_stretch").count().select("_stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy("_stretch").orderBy(*order))
    return marked.withColumn("_place", place).join(firsts, "_stretch").select(
        (F.lit(start - 1) + F.col("_first") + F.col("_place")).cast("long").alias(id_col), *rows.columns)


def append_with_ids(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    order: Sequence[str],
    partition_by: Sequence[str] = (),
    id_col: str = "id",
) -> None:
    start = max_id(spark, path, id_col) + 1
    out = with_row_ids(df, order, start, id_col)
    write_table(out, path, partition_by, mode="append")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> None:
    """Write a table, in folders ``by_<column>=...`` for each column of
    ``partition_by``.

    The columns themselves stay in the data files: text read back from a folder
    name loses leading zeros and empty values, and names hold the beginning of long
    ones only.  A partitioned table may have no data file at all, so read it with a
    schema.
    """
    folders = [f"by_{c}" for c in partition_by]
    copies = df.withColumns({f: F.left(F.col(c).cast("string"), F.lit(FOLDER_NAME)) for f, c in zip(folders, partition_by)}) if folders else df
    if folders:  # few files of like size per folder, also for a value that most rows hold
        copies = copies.hint("rebalance", *folders)
    writer = copies.write.mode(mode)
    (writer.partitionBy(*folders) if folders else writer).parquet(path)


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder below the checkpoint root and read
    it back.

    Used where a costly input feeds two branches of one plan (a summary and
    a scan): Spark would otherwise evaluate it twice.  The staged table is
    in the shared folder, so it survives the loss of any executor.
    """
    path = session.fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append to a database table (the stored tables' original home).

    Rows already carry their ids, so a retried append can be made idempotent
    by a unique key on the target.  Needs the database's JDBC driver.
    """
    df.write.mode("append").jdbc(url, table, properties=properties)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send topic messages (``topic``, ``value``) to a broker; the topic of
    each record comes from its row.  Needs the spark-sql-kafka connector."""
    (messages.select("topic", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())
