"""Replay stored tables through a streaming job to backtest a rule or bootstrap its state."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.session import run_concurrently
from auditlake.sources.tables import read_table
from auditlake.storage.folders import COMPRESSION_OPTIONS, SMALL_ROW_GROUPS, Folder

# Arrival time column for each table. Log lines have none and are replayed file by file.
_ARRIVAL_TIME_COLUMNS = {
    "bus_messages": "publish_time",
    "agent_events": "received_at",
    "otlp_exports": "received_at",
    "api_pages": "fetched_at",
    "chat_transcripts": "fetched_at",
}


def replay(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str],
    landing_path: str,
    num_slices: int,
) -> Iterator[int]:
    """Write `tables` to `landing_path` in even, arrival-ordered slices, yielding after each."""
    target = Folder(spark, landing_path)

    def stage_slices(table: str) -> None:
        df = read_table(spark, folder, table)
        sliced_df = df.withColumn("slice", _slice_number(df, table, num_slices))
        writer = sliced_df.write.options(
            **SMALL_ROW_GROUPS, **COMPRESSION_OPTIONS
        ).partitionBy("slice")
        writer.parquet(f"{landing_path}/_pending/{table}")

    run_concurrently(spark, *(partial(stage_slices, table) for table in tables))
    for slice_number in range(num_slices):
        for table in tables:
            pending = target / f"_pending/{table}/slice={slice_number}"
            if pending.exists():
                pending.move_to((target / table).create() / f"slice-{slice_number}")
        yield slice_number


def _slice_number(df: DataFrame, table: str, num_slices: int) -> Column:
    if table not in _ARRIVAL_TIME_COLUMNS:
        return F.pmod(F.xxhash64("file_id"), F.lit(num_slices))
    arrival_micros = F.unix_micros(_ARRIVAL_TIME_COLUMNS[table])
    probabilities = [i / num_slices for i in range(1, num_slices + 1)]
    upper_bounds = df.select(arrival_micros.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.1 / num_slices
    )
    return sum(
        ((arrival_micros > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
