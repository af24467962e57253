"""Landed feed files as feed lines.

A gateway lands newline-delimited feed files in a folder.  The text source
keeps each line's bytes as they are (no UTF-8 repair), so invalid bytes are
still detected by verification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enginewatch import session


#: What Spark's reader of whole files returns.
WHOLE_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Feed lines of every file below ``path``: line_id (unique, increasing
    in file and line order), landing_file, line_no (1-based within its
    file), received_at (the file's modification time) and line (bytes).
    Empty lines are kept; verification skips them."""
    session.prepare(spark)
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("landing_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").cast("binary").alias("line"),
    )
    in_file = Window.partitionBy("landing_file").orderBy("line_id")
    return raw.select(
        "line_id", "landing_file", F.row_number().over(in_file).cast("int").alias("line_no"),
        "received_at", "line",
    )


def stream_feed_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole feed files as they land anywhere below ``path``: ``path``, ``landed_at`` (their
    modification time) and ``content``.  ``lines_of_files`` splits them, so a line is
    known by its file and number.  Files must be moved into place complete."""
    session.prepare(spark)
    reader = spark.readStream.format("binaryFile").schema(WHOLE_FILE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path).select("path", F.col("modificationTime").alias("landed_at"), "content")


def lines_of_files(files: DataFrame) -> DataFrame:
    """The non-empty lines of whole files (``file_id``, ``content``) as bytes.

    Lines end at LF, CR or CRLF; ``line_no`` counts from 1, empty lines included,
    and is the same in every run.  Latin-1 maps each byte to a character and back,
    so invalid text survives.  Files differ much in length, hence the exchange.
    """
    lines = F.split(F.decode("content", "ISO-8859-1"), "\r\n|\r|\n")
    numbered = files.select("file_id", F.posexplode(lines).alias("at", "text")).where("text <> ''")
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return numbered.select("file_id", (F.col("at") + 1).alias("line_no"), F.encode("text", "ISO-8859-1").alias("line")).repartition(tasks)
