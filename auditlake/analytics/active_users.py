"""Estimate active users from stored HyperLogLog sketches, so dashboards never rescan events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: about 16 KiB per sketch and a standard error below 1 percent.
SKETCH_BITS = 14


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build one `sketch` of user IDs per `vendor` and `day`. Input need not be deduplicated."""
    # Hash IDs first because HLL sketches ignore empty strings.
    return (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("vendor", F.to_date("event_time").alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("sketch"))
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users for each day that has a sketch.

    Sketches for the same day are merged, so late-arriving data can be appended.
    """
    current_day_sketch = F.when(F.col("days_later") == 0, F.col("sketch"))
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("vendor", F.date_add("day", "days_later").alias("day"))
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg(current_day_sketch)).alias(
                "daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_users"),
        )
        .filter(F.col("daily_users") > 0)
    )
