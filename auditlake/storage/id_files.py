"""Id indexes that support batch lookups without a full scan.

Large folders are hash-partitioned into files, with per-file Bloom filters (see `key_filters`) in
`_filters`. Most ids in a batch are new, so a lookup opens only the few files containing duplicates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators.joins import prefilter_history
from auditlake.storage.file_log import escape_glob
from auditlake.storage.folders import COMPRESSION_OPTIONS, Folder
from auditlake.storage.key_filters import (
    FILTER_SCHEMA,
    build_bloom_filters,
    key_hash,
    probe_bloom_filters,
)

# Below this many ids, a full scan is faster than probing a Bloom filter.
MIN_INDEXED_IDS = 65_536

_FILTERS = "_filters/bloom"


@dataclass(frozen=True)
class IdIndex:
    """Reads and writes id folders with the given `schema` and lookup `keys`."""

    schema: str
    keys: tuple[str, ...]

    def write(self, ids: DataFrame, folder: Folder, count: int | None = None) -> None:
        """Write `ids` to `folder`. The input is evaluated twice unless `count` is given."""
        count = ids.count() if count is None else count
        if count < MIN_INDEXED_IDS:
            ids.repartition(1).write.mode("append").parquet(
                folder.path, **COMPRESSION_OPTIONS
            )
            return
        # Both file count and file size grow with the square root of the number of ids.
        hash_bits = max(round(math.log2(count / 256) / 2), 1)
        partition_id = F.shiftrightunsigned(
            F.xxhash64(*self.keys), 64 - hash_bits
        ).cast("int")
        ids.repartitionById(2**hash_bits, partition_id).write.mode("append").parquet(
            folder.path, **COMPRESSION_OPTIONS
        )
        written = self.read(folder.spark, [folder.path])
        hashes = written.select(
            F.col("_metadata.file_name").alias("name"), key_hash(self.keys)
        )
        build_bloom_filters(hashes, F.lit(count)).write.parquet(
            f"{folder.path}/{_FILTERS}"
        )

    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*paths)

    def read_for(self, df: DataFrame, folders: Sequence[str]) -> DataFrame:
        """Read a subset of the ids in `folders` that includes all matches for materialized `df`."""
        spark = df.sparkSession
        indexed = {
            path for path in folders if Folder(spark, f"{path}/{_FILTERS}").exists()
        }
        paths = [path for path in folders if path not in indexed]
        if indexed:
            reader = spark.read.schema(f"name string, {FILTER_SCHEMA}")
            filters = reader.parquet(*(f"{path}/{_FILTERS}" for path in indexed))
            folder_uri = F.regexp_replace(
                "_metadata.file_path", rf"{_FILTERS}/[^/]*\z", ""
            )
            filters = filters.withColumn("uri", F.concat(folder_uri, "name"))
            candidate_files = (
                probe_bloom_filters(filters, df, self.keys).select("uri").distinct()
            )
            paths += (
                escape_glob(unquote(file.uri)) for file in candidate_files.collect()
            )
        return prefilter_history(self.read(spark, paths), df, self.keys)
