"""Per-key running aggregates that spread hot keys across tasks.

A window partitioned by feed or by user sorts all rows of the hottest key in a single task.
These operators instead range-partition rows by both key and sort order, so ranges are of similar
size and a hot key spans many of them. Each range is scanned independently, seeded with one row
holding the aggregate of the preceding ranges.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from auditlake.storage.folders import materialize


def with_running_aggregate(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    value: Column,
    agg_func: Callable[[str], Column] = F.sum,
    include_current: bool = True,
) -> DataFrame:
    """Add a column `name` with the running aggregate of `value` per key, sorted by `order`.

    `agg_func` must give the same result when applied to its own partial aggregates, as sum, min and
    max do. `order` should uniquely identify rows within a key.
    """
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    ranges = materialize(
        frame.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumn("_value", value)

    seed_window = Window.partitionBy(*keys).orderBy("_range")
    seeds = (
        ranges.groupBy(*keys, "_range")
        .agg(agg_func("_value").alias("_value"))
        .withColumn(
            "_value", agg_func("_value").over(_cumulative_window(seed_window, -1))
        )
        .filter(F.col("_value").isNotNull())
        .withColumn("_seed", F.lit(True))
    )

    range_window = Window.partitionBy(*keys, "_range").orderBy(
        F.asc_nulls_last("_seed"), *order
    )
    running_window = _cumulative_window(range_window, 0 if include_current else -1)
    # Use one range per task. Hash partitioning would co-locate several ranges of a hot key.
    n_partitions = max(
        len(ranges.inputFiles()), frame.sparkSession.sparkContext.defaultParallelism
    )
    return (
        ranges.unionByName(seeds, allowMissingColumns=True)
        .repartitionById(n_partitions, "_range")
        .withColumn(name, agg_func("_value").over(running_window))
        .filter(F.col("_seed").isNull())
        .select(*frame.columns, name)
    )


def with_position(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add consecutive row numbers per key, starting at 1."""
    return with_running_aggregate(frame, keys, order, name, F.lit(1))


def with_previous_row(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with `order` and `columns` from the key's preceding row, or null."""
    row = F.struct(*order, *columns)
    return with_running_aggregate(
        frame, keys, order, "previous", row, F.max, include_current=False
    )


def _cumulative_window(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)
