"""Deduplication for feeds with at-least-once delivery. The earliest arrival of an event is kept."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Event ids are only unique within a feed.
EVENT_KEY = ("vendor", "event_id")
ARRIVAL_ORDER = ("ingest_time", "sequence")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    For limits up to 1,000 Spark also applies the limit before the shuffle, so a hot key shuffles at
    most that many rows per task.
    Ids often share a long prefix; partitioning by their hash first lets sorts compare integers.
    """
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by `order`."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def first_copies(copies: DataFrame, where: Column | None = None) -> DataFrame:
    """Deduplicate events, keeping the earliest record of each if it satisfies `where`.

    A later duplicate may differ from the first, so rows cannot be filtered before deduplication.
    Records that fail `where` are still shuffled, but with only their key and arrival columns.
    """
    if where is None:
        return first_row_per_key(copies, EVENT_KEY, ARRIVAL_ORDER)
    return unmask_rows(
        first_row_per_key(masked(copies, where), EVENT_KEY, ARRIVAL_ORDER)
    )


def masked(copies: DataFrame, where: Column) -> DataFrame:
    """Keep key and arrival columns and pack the rest into a struct, null unless `where` is true."""
    payload_cols = [
        name for name in copies.columns if name not in EVENT_KEY + ARRIVAL_ORDER
    ]
    return copies.select(
        *EVENT_KEY,
        *ARRIVAL_ORDER,
        F.when(where, F.struct(*payload_cols)).alias("_wanted")
    )


def unmask_rows(copies: DataFrame) -> DataFrame:
    """Keep the `masked` rows that satisfied the condition and unpack their payload columns."""
    return copies.filter(F.col("_wanted").isNotNull()).select(
        *EVENT_KEY, *ARRIVAL_ORDER, "_wanted.*"
    )


def drop_seen(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop events whose key is already in the ledger."""
    return events.join(ledger.select(*EVENT_KEY), list(EVENT_KEY), "left_anti")


def drop_preceded(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Like `drop_seen`, but keep records that arrived before all ledger entries for their key."""
    ledger_entries = ledger.select(
        F.struct(*EVENT_KEY).alias("_key"), F.struct(*ARRIVAL_ORDER).alias("_arrival")
    )
    same_event = [F.col(name) == F.col("_key")[name] for name in EVENT_KEY]
    return events.join(
        ledger_entries,
        [*same_event, F.col("_arrival") <= F.struct(*ARRIVAL_ORDER)],
        "left_anti",
    )


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feeds)
