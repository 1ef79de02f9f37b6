"""Joins for skewed data: lookup joins, interval joins and as-of joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import MICROSECOND, bin_start
from auditlake.operators.ordered import with_running_aggregate
from auditlake.storage.folders import estimate_size_bytes

# Size limit for broadcast hints, and the per-key overhead on top of the key's string length.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024
_KEY_OVERHEAD_BYTES = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys, to a lookup table with at most one match per row.

    Spark broadcasts the lookup table if its runtime size allows, and otherwise splits skewed
    partitions. Splitting requires both sides to come directly from a shuffle, which is not true of
    a table just grouped by `keys`. Adding the key hash to the join condition forces that shuffle.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [F.xxhash64(*keys) == F.xxhash64(*key_aliases.values())]
    join_conditions += [
        F.col(key) == F.col(alias) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its estimated size fits `MAX_BROADCAST_BYTES`."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _KEY_OVERHEAD_BYTES
    (total_bytes,) = df.agg(F.sum(row_bytes)).first()
    return df if total_bytes and total_bytes > MAX_BROADCAST_BYTES else F.broadcast(df)


def prefilter_history(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Prefilter the stored table `history`, keeping all rows that match `batch` on string `keys`.

    An anti-join of a small batch would shuffle the entire history. If `history` is large and the
    batch keys fit in `max_bytes`, a broadcast semi-join filters it without a shuffle.
    Otherwise it is returned unfiltered.
    """
    if estimate_size_bytes(history) <= max_bytes:
        return history
    batch_keys = batch.select(*keys).distinct()
    (total_bytes,) = batch_keys.agg(
        F.sum(F.octet_length(F.concat_ws("", *keys)) + _KEY_OVERHEAD_BYTES)
    ).first()
    if total_bytes and total_bytes > max_bytes:
        return history
    return history.join(F.broadcast(batch_keys), list(keys), "left_semi")


def salted_join(
    skewed_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    row_id: Column | str,
    n_salts: int = 16,
) -> DataFrame:
    """Inner join with salting to spread each key over `n_salts` tasks.

    `skewed_df` is salted by the hash of `row_id`, and `small_df` is replicated for every salt value.
    """
    salted_df = skewed_df.withColumn("_salt", F.pmod(F.hash(row_id), F.lit(n_salts)))
    replicated_df = small_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    n_salts: int = 1,
) -> DataFrame:
    """Join each left row to all right rows with the same key that occur 0 to `tolerance` later.

    Rows are joined on time bins as wide as the interval, so a hot key is spread across bins and
    rows far apart in time are never compared. Streaming inputs are supported, but Spark cannot
    split skewed bins there automatically; set `n_salts` to salt the left rows of each bin.
    """
    bin_width = max(tolerance, MICROSECOND)
    replicated_df = left.withColumn(
        "_shift", F.explode(F.lit([timedelta(0), bin_width]))
    )
    shifted_bin = (bin_start(left_time, bin_width) + F.col("_shift")).alias("_bin")
    binned_left = replicated_df.select(*left.columns, shifted_bin)
    binned_right = right.withColumn("_bin", bin_start(right_time, bin_width))
    join_keys = ["_bin", *keys]
    if n_salts > 1:
        pairs = salted_join(
            binned_left, binned_right, join_keys, F.xxhash64(*left.columns), n_salts
        )
    else:
        pairs = binned_left.join(binned_right, join_keys)
    within_tolerance = F.col(right_time).between(
        F.col(left_time), F.col(left_time) + tolerance
    )
    return pairs.filter(within_tolerance).drop("_bin")


def next_row_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    tolerance: timedelta,
) -> DataFrame:
    """As-of join each left row to the first right row with the same key 0 to `tolerance` later.

    Each order is a (time column, id column) pair. To avoid generating all candidate pairs, both
    sides are unioned and scanned per key in reverse time order, tracking the earliest right row.
    """
    (left_time, left_id), right_time = left_order, right_order[0]
    payload_cols = [name for name in right.columns if name not in (*keys, *right_order)]
    candidates = (
        right.dropna(subset=[*keys, right_time])
        .groupBy(*keys, (-F.unix_micros(right_time)).alias("_backwards"))
        .agg(F.min(F.struct(*right_order, *payload_cols)).alias("_candidate"))
    )
    tagged_left = left.dropna(subset=[*keys, left_time]).withColumns(
        {"_backwards": -F.unix_micros(left_time), "_seeker": F.lit(True)}
    )
    scanned_df = with_running_aggregate(
        tagged_left.unionByName(candidates, allowMissingColumns=True),
        keys,
        ["_backwards", "_seeker", left_id],
        "_next",
        F.col("_candidate"),
        F.min,
    )
    within_tolerance = F.col("_next")[right_time] <= F.col(left_time) + tolerance
    return scanned_df.filter(F.col("_seeker") & within_tolerance).select(
        *left.columns, "_next.*"
    )
