"""Exact counts over a trailing time window, evaluated at every event.

A range frame rescans its window for each row and needs all rows of a key in one task. These
operators instead emit a +1 delta when an item enters the window and a -1 delta when it leaves,
then take the running sum of the deltas.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.times import MICROSECOND, bin_start
from auditlake.operators.ordered import with_running_aggregate


def rolling_count(
    events: DataFrame, keys: Sequence[str], duration: timedelta
) -> DataFrame:
    """Count events in `[t - duration, t]` as `in_window`, per key and distinct `event_time` t."""
    event_time = F.col("event_time")
    deltas = events.select(
        *keys, _window_deltas(event_time, event_time + (duration + MICROSECOND))
    )
    return _accumulate_deltas(deltas.withColumn("_report", F.col("_change") > 0), keys)


def rolling_distinct(
    events: DataFrame, keys: Sequence[str], value_col: str, duration: timedelta
) -> DataFrame:
    """Like `rolling_count`, but `in_window` counts the distinct values of `value_col`."""
    # Bins are as wide as the window, so a value never expires between occurrences in the same bin.
    intervals = events.groupBy(
        *keys, value_col, bin_start("event_time", duration).alias("_bin")
    ).agg(F.min("event_time").alias("_first"), F.max("event_time").alias("_last"))
    next_start = F.lead("_first").over(
        Window.partitionBy(*keys, value_col).orderBy("_bin")
    )
    intervals = intervals.withColumn(
        "_end", F.least(F.col("_last") + (duration + MICROSECOND), next_start)
    )
    deltas = intervals.select(*keys, _window_deltas(F.col("_first"), F.col("_end")))
    output_times = events.select(*keys, "event_time", F.lit(True).alias("_report"))
    return _accumulate_deltas(
        deltas.unionByName(output_times, allowMissingColumns=True), keys
    )


def _window_deltas(start_time: Column, end_time: Column) -> Column:
    deltas = [(start_time, 1), (end_time, -1)]
    return F.inline(
        F.array(
            *(
                F.struct(time.alias("event_time"), F.lit(delta).alias("_change"))
                for time, delta in deltas
            )
        )
    )


def _accumulate_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    net_deltas = deltas.groupBy(*keys, "event_time").agg(
        F.sum("_change").alias("_change"), F.bool_or("_report").alias("_report")
    )
    counts_df = with_running_aggregate(
        net_deltas, keys, ["event_time"], "in_window", F.col("_change")
    )
    return counts_df.filter("_report").select(*keys, "event_time", "in_window")
