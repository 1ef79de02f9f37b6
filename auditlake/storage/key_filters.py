"""Bloom filters for file skipping, so a small batch opens only files that may contain its keys.

Each file's keys are bucketed by the leading bits of their hash, and each bucket's filter is stored
as one row with a 4 KB bitmap. Probing is then an equi-join on the bucket. There is about one filter
row per thousand keys. The filters have no false negatives and a false positive rate below 1 in
10,000.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.session import run_concurrently

FILTER_SCHEMA = "depth int, bucket bigint, bitmap binary"

# Maximum number of (hash, bucket) pairs to broadcast, at 16 bytes each. Larger batches fall back
# to a full scan, whose cost is proportionate at that size.
MAX_PROBES = 2_000_000

_KEYS_PER_BUCKET = 1536
_POSITION_BITS = 15


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias("hash")


def build_bloom_filters(hashes: DataFrame, key_count: Column) -> DataFrame:
    """Build Bloom filters from `key_hash` values. The other columns of `hashes` identify the file.

    `key_count` is the number of keys across the full hash range, of which a file may cover a part.
    """
    file_cols = [name for name in hashes.columns if name != "hash"]
    depth = F.greatest(F.ceil(F.log2(key_count / _KEYS_PER_BUCKET)), F.lit(0)).cast(
        "int"
    )
    return (
        hashes.withColumn("depth", depth)
        .withColumn("bit", F.explode(F.array(*_bit_positions())))
        .groupBy(_bucket(), "depth", *file_cols)
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )


def probe_bloom_filters(
    filters: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored `filters` that may contain a key from `rows`. Evaluates `rows` twice."""
    hashes = rows.select(key_hash(keys)).distinct()
    key_count, (depths,) = run_concurrently(
        rows.sparkSession, hashes.count, filters.agg(F.collect_set("depth")).first
    )
    if not depths or key_count * len(depths) > MAX_PROBES:
        return filters
    probes = hashes.withColumn("depth", F.explode(F.lit(depths)))
    probes = probes.select(_bucket().alias("asked"), "hash")
    might_contain = reduce(
        and_, map(_is_set, _bit_positions()), F.col("bucket") == F.col("asked")
    )
    return filters.join(F.broadcast(probes), might_contain, "left_semi")


def _bucket() -> Column:
    """Return the top `depth` bits of `hash`, prefixed with a 1 bit to be unique across depths."""
    prefixed_hash = F.shiftrightunsigned("hash", 2).bitwiseOR(F.lit(1 << 62))
    return F.call_function("shiftright", prefixed_hash, 62 - F.col("depth")).alias(
        "bucket"
    )


def _bit_positions() -> list[Column]:
    return [
        F.shiftright(F.xxhash64("hash", F.lit(seed)), shift).bitwiseAND(
            2**_POSITION_BITS - 1
        )
        for seed in range(2)
        for shift in range(0, 4 * _POSITION_BITS, _POSITION_BITS)
    ]


def _is_set(bit: Column) -> Column:
    byte = F.substr("bitmap", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
