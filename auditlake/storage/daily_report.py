"""Incrementally refresh a date-partitioned report, recomputing only dates with new events."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.storage.event_table import EventTable
from auditlake.storage.folders import temporary
from auditlake.storage.tables import BatchTable


def refresh_daily_report(
    events: DataFrame,
    root: str,
    build_report: Callable[[DataFrame], DataFrame],
    time_column: str,
) -> DataFrame:
    """Merge new events into the report under `root` and return the full report.

    `build_report` must compute each date from that date's events only, and `time_column` names its
    output column that determines the date. The result adds `report_date` and `batch`, the
    zero-based number of the refresh that last wrote that date.

    Events are first merged into `{root}/events`, so they are deduplicated however the input is
    split across calls. The report then catches up with that table, even after an interrupted call.
    """
    spark = events.sparkSession
    partition_columns = ["report_date"]

    def build_dated_report(df: DataFrame) -> DataFrame:
        return build_report(df).withColumn("report_date", F.to_date(time_column))

    events = events.withColumn("report_date", F.to_date("event_time"))
    event_table = EventTable(spark, f"{root}/events", events.schema, partition_columns)
    report_table = BatchTable(
        spark, f"{root}/report", build_dated_report(events).schema, partition_columns
    )

    with temporary(events) as incoming:
        event_table.merge(incoming)
    for batch in range(report_table.last_batch() + 1, event_table.last_batch() + 1):
        stale_partitions = event_table.changed_after(batch - 1)
        report_table.append(
            build_dated_report(event_table.read(stale_partitions)),
            batch,
            replacing=stale_partitions,
        )
    return report_table.read()
