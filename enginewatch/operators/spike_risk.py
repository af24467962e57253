"""How likely an engine is to have a vibration spike on the next day.

An engine's own share of days with a spike is a poor guide while few days are
known, so it is drawn towards the share of the whole fleet.  How far depends on how
much engines differ: the less they do, the more days it takes before an engine's own
history counts.  That measure too is taken from the days before the forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enginewatch.config import VIBRATION_ALARM
from enginewatch.operators.history import PAIR, finite, with_time

#: Days that the table must hold before the first forecast.
FIRST_DAYS = 3

#: Least and greatest likeness of an engine's days, from 0 (engines do not differ) to 1
#: (each engine has a spike on all days or on none).
LIKENESS = (0.01, 0.9)

#: Parts of one in which fractions are summed, so that the order of rows can't change a sum.
PARTS = 1_000_000


def daily_spikes(raw: DataFrame, level: float = VIBRATION_ALARM) -> DataFrame:
    """Per engine and day with readings: their number, and whether a finite
    vibration reached ``level``."""
    return with_time(raw).groupBy(*PAIR, F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("readings"), F.coalesce(F.bool_or(finite(F.col("vibration")) >= level), F.lit(False)).alias("spiked"))


def engine_days(daily: DataFrame) -> DataFrame:
    """Every day from each engine's second to the one after the table's last, with
    what was known of the engine before it.  ``spiked`` is false on days without
    readings and null on the day still to come."""
    span = daily.agg(F.min("day").alias("table_first"), F.max("day").alias("table_last"))
    days = daily.groupBy(*PAIR).agg(F.min("day").alias("first")).join(F.broadcast(span)).select(  # a single row
        *PAIR, "table_first", "table_last", F.explode(F.sequence("first", F.date_add("table_last", 1))).alias("day"))
    spiked = F.when(F.col("day") <= F.col("table_last"), F.coalesce("spiked", F.lit(False)))
    before = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.join(daily, [*PAIR, "day"], "left").withColumn("spiked", spiked).select(
        *PAIR, "table_first", "day", "spiked", F.sum("readings").over(before).alias("readings_before"),
        F.count("*").over(before).alias("days_before"), F.count_if("spiked").over(before).alias("spikes_before"),
    ).where("days_before > 0")


def fleet_before(days: DataFrame) -> DataFrame:
    """Per day, from all engines' days before it: the ``share`` with a spike and the
    ``weight`` of that share, in days, against an engine's own history."""
    own = F.floor(F.lit(PARTS) * F.col("spikes_before") * F.col("spikes_before") / F.col("days_before"))
    sums = days.groupBy("day").agg(
        F.count("*").alias("engines"), F.sum("days_before").alias("n"), F.sum("spikes_before").alias("s"),
        F.sum(F.col("days_before") * F.col("days_before")).alias("squares"), (F.sum(own) / PARTS).alias("own"))
    # Mean squares between and within engines, as in an analysis of variance.
    between = F.try_divide(F.col("own") - F.col("s") * F.col("s") / F.col("n"), F.col("engines") - 1)
    within = F.try_divide(F.col("s") - F.col("own"), F.col("n") - F.col("engines"))
    size = F.try_divide(F.col("n") - F.col("squares") / F.col("n"), F.col("engines") - 1)
    likeness = F.try_divide(between - within, between + (size - 1) * within)
    bounded = F.least(F.lit(LIKENESS[1]), F.greatest(F.lit(LIKENESS[0]), F.coalesce(likeness, F.lit(LIKENESS[0]))))
    return sums.select("day", ((F.col("s") + 0.5) / (F.col("n") + 1)).alias("share"), (1 / bounded - 1).alias("weight"))


def forecast(daily: DataFrame) -> DataFrame:
    """The ``risk`` of a spike for each engine and day, beside what came of it.

    Takes ``daily_spikes``.  Forecasts start on the table's fourth day and end with
    the day after its last.  An engine gets them from the day after its first
    reading; a risk depends on earlier days only.
    """
    days = engine_days(daily)
    risk = (F.col("spikes_before") + F.col("share") * F.col("weight")) / (F.col("days_before") + F.col("weight"))
    return days.where(F.col("day") >= F.date_add("table_first", FIRST_DAYS)).join(fleet_before(days), "day").select(
        *PAIR, "day", "readings_before", "spiked", risk.alias("risk"))
