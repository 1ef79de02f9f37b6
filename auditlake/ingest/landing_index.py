"""A file-skipping index on landing table keys, so a sync reads only the files it needs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.sources.tables import read_table, scan_table, table_folder
from auditlake.storage.file_log import (
    FILE_SCHEMA,
    InputFile,
    file_metadata_columns,
    list_new_files,
    list_current_files,
)
from auditlake.storage.key_filters import (
    FILTER_SCHEMA,
    build_bloom_filters,
    key_hash,
    probe_bloom_filters,
)
from auditlake.storage.tables import BatchTable

_FILE_COLUMNS = list(InputFile._fields)


class LandingIndex:
    """Per-file Bloom filters on the column `key` of a table in `folder`, stored at `path`.

    The index updates incrementally on use, reading only the key column of each new file, once. It
    never modifies the table, whose owner may add, rewrite or remove files between lookups.
    """

    def __init__(
        self, spark: SparkSession, path: str, folder: str, table: str, key: str
    ):
        self._spark = spark
        self._table = (folder, table)
        self._key = key
        self._filters = BatchTable(spark, path, f"{FILE_SCHEMA}, {FILTER_SCHEMA}")

    def rows_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching `lookup_keys`, which should be materialized."""
        current_files = list_current_files(
            self._spark, table_folder(self._spark, *self._table).path
        )
        if len(current_files.inputFiles()) <= 1:
            return read_table(self._spark, *self._table)
        self._catch_up(current_files)
        matches = probe_bloom_filters(self._filters.read(), lookup_keys, [self._key])
        files = current_files.join(
            matches.select(*_FILE_COLUMNS), _FILE_COLUMNS, "left_semi"
        ).collect()
        return read_table(
            self._spark, *self._table, files=[InputFile(*file) for file in files]
        )

    def _catch_up(self, current_files: DataFrame) -> None:
        """Index new files. One row without a filter marks each file as indexed, even if empty."""
        indexed_files = self._filters.read().filter(F.col("bucket").isNull())
        if new_files := list_new_files(current_files, indexed_files):
            rows = scan_table(self._spark, *self._table, files=new_files)
            hashes = rows.select(
                *file_metadata_columns(), key_hash([self._key])
            ).distinct()
            filters = build_bloom_filters(
                hashes, F.count("*").over(Window.partitionBy("uri"))
            )
            marker_rows = current_files.join(indexed_files, _FILE_COLUMNS, "left_anti")
            self._filters.append(
                filters.unionByName(marker_rows, allowMissingColumns=True)
            )
