"""Compact streaming tables and identify obsolete directories that are safe to delete."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.storage.event_table import find_tables
from auditlake.storage.folders import Folder
from auditlake.storage.tables import BatchTable


def compact_tables(spark: SparkSession, root: str) -> list[str]:
    """Compact all streaming tables under `root` and return the paths that are safe to delete.

    Queries can keep running during compaction. Batches that a query has yet to read are never
    returned. A rule added later starts from the remaining batches.
    """
    folder, obsolete_paths = Folder(spark, root), []
    in_flight_df = _latest_batch_files(folder)
    for pattern in ("*", "*/*", "listings/*/*"):
        for table in find_tables(folder, pattern):
            table.compact(through=table.last_batch() - 1)
            obsolete_paths += table.obsolete_folders(
                _first_needed_batch(table, in_flight_df)
            )
    return obsolete_paths


def _latest_batch_files(root: Folder) -> DataFrame | None:
    """Return the files in each source's latest micro-batch, or None if any query has no batches."""
    source_logs = root.glob("checkpoints/*/sources/*/[0-9]*")
    if {path.split("/")[1] for path in source_logs} != set(
        (root / "checkpoints").children()
    ):
        return None
    source_dirs = sorted(
        {f"{root.path}/{path.rpartition('/')[0]}" for path in source_logs}
    )
    entries_df = root.spark.read.schema("path string, batchId bigint").json(source_dirs)
    entries_df = entries_df.withColumn(
        "source", F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    )
    latest_batch_id = F.max("batchId").over(Window.partitionBy("source"))
    return (
        entries_df.withColumn("newest", latest_batch_id)
        .filter("batchId = newest")
        .select("path")
    )


def _first_needed_batch(table: BatchTable, in_flight_df: DataFrame | None) -> int:
    if in_flight_df is None:
        return 0
    table_name = table.folder.path.rpartition("/")[2]
    batch_id = F.regexp_extract("path", rf"/\Q{table_name}\E/batch=(\d+)/", 1).try_cast(
        "long"
    )
    (min_batch_id,) = in_flight_df.agg(F.min(batch_id)).first()
    return table.last_batch() if min_batch_id is None else min_batch_id
