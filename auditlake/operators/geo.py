"""Look up IPv4 addresses in a table of address ranges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.network import MAX_IPV4, ipv4_to_long
from auditlake.operators.joins import lookup_join

# Bucket addresses and ranges into blocks of 4,096 to turn the range join into an equi-join.
_BLOCK_BITS = 12


def with_location(
    df: DataFrame, ranges: DataFrame, ip_col: str = "source_ip"
) -> DataFrame:
    """Enrich each row with the columns of the `[first_ip, last_ip]` range containing its address.

    If ranges overlap, the lowest `range_id` takes precedence. No rows are added or dropped: IPv6,
    invalid and unmatched addresses get nulls.
    """
    keyed_df = df.withColumn("_address", ipv4_to_long(ip_col)).withColumn(
        "_block", F.shiftright("_address", _BLOCK_BITS)
    )
    in_range = (F.col("_address") >= F.col("_start")) & (
        F.col("_address") < F.col("_stop")
    )
    enriched_df = lookup_join(
        keyed_df, _disjoint_segments(ranges), ["_block"], "left", in_range
    )
    return enriched_df.select(*df.columns, "_place.*")


def _disjoint_segments(ranges: DataFrame) -> DataFrame:
    """Split ranges at block and range boundaries, keeping the lowest `range_id` per segment."""
    location_cols = [
        name
        for name in ranges.columns
        if name not in ("range_id", "first_ip", "last_ip")
    ]
    first_ip = F.greatest("first_ip", F.lit(0))
    last_ip = F.least("last_ip", F.lit(MAX_IPV4))
    blocks = F.sequence(
        F.shiftright(first_ip, _BLOCK_BITS), F.shiftright(last_ip, _BLOCK_BITS)
    )
    block_ranges = (
        ranges.filter(first_ip <= last_ip)
        .withColumn("_block", F.explode(blocks))
        .select(
            "_block",
            F.greatest(first_ip, F.shiftleft("_block", _BLOCK_BITS)).alias("_from"),
            F.least(last_ip + 1, F.shiftleft(F.col("_block") + 1, _BLOCK_BITS)).alias(
                "_until"
            ),
            F.struct("range_id", *location_cols).alias("_place"),
        )
    )
    boundaries = block_ranges.select(
        "_block", F.explode(F.array("_from", "_until")).alias("_start")
    )
    segments = boundaries.withColumn(
        "_stop", F.lead("_start").over(Window.partitionBy("_block").orderBy("_start"))
    ).filter(F.col("_start") < F.col("_stop"))
    return (
        segments.join(block_ranges, "_block")
        .filter(
            (F.col("_from") <= F.col("_start")) & (F.col("_stop") <= F.col("_until"))
        )
        .groupBy("_block", "_start", "_stop")
        .agg(F.min_by("_place", "_place.range_id").alias("_place"))
    )
