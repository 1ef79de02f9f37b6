"""Isolate data by sensitivity classification and enforce per-feed retention."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.feeds import FEEDS, Feed
from auditlake.functions.times import utc
from auditlake.operators.dedupe import union_feeds
from auditlake.operators.joins import lookup_join
from auditlake.session import run_concurrently
from auditlake.storage.folders import Folder, OwnFolder, materialize, write_table
from auditlake.storage.tables import append_missing
from auditlake.vocabulary import INTERNAL, RESTRICTED

DEFAULT_RETENTION_DAYS = 365

_DAY = ["vendor", "ingest_date"]
_DAY_SCHEMA = "vendor string, ingest_date date"


def classification(feeds: Iterable[Feed] = FEEDS.values()) -> Column:
    """Return the data classification of each row's feed: Restricted unless declared Internal."""
    internal_keys = [feed.key for feed in feeds if feed.classification == INTERNAL]
    return F.when(F.col("vendor").isin(internal_keys), INTERNAL).otherwise(RESTRICTED)


def split_by_sensitivity(
    events: DataFrame, roots: Mapping[str, str], feeds: Iterable[Feed] = FEEDS.values()
) -> DataFrame:
    """Write each classification to its own root, partitioned by feed and ingest date.

    The writes are separate, so even temporary files stay isolated. The feed filter is pushed down
    to the scan, so each payload is still parsed only once. Returns the union of the written tables.
    """
    classified = events.withColumns(
        {
            "classification": classification(feeds),
            "ingest_date": F.to_date("ingest_time"),
        }
    )
    write_tasks = [
        partial(
            write_table,
            classified.filter(F.col("classification") == level),
            roots[level],
            "vendor",
            "ingest_date",
        )
        for level in (INTERNAL, RESTRICTED)
    ]
    return union_feeds(*run_concurrently(events.sparkSession, *write_tasks))


def with_expiry(df: DataFrame, policy: DataFrame, as_of: datetime) -> DataFrame:
    """Add `expired`: whether the feed's `retention_days` have passed since `ingest_date` ended.

    Feeds missing from `policy` are retained for a year, and a period of 0 or less disables expiry.
    Use this to find the partitions of a long-lived table that its owner can drop.
    """
    retention_days = F.coalesce("retention_days", F.lit(DEFAULT_RETENTION_DAYS))
    age_days = F.datediff(F.lit(utc(as_of).date()), "ingest_date")
    with_policy = lookup_join(
        df, policy.select("vendor", "retention_days"), ["vendor"], "left"
    )
    return with_policy.select(
        *df.columns,
        ((retention_days > 0) & (age_days > retention_days)).alias("expired"),
    )


class WorkingStore:
    """A working copy of rows, partitioned by feed and ingest date. Partition expiry is permanent.

    Without a `path`, the store creates its own folder and deletes expired partitions from it.
    With a `path`, it only filters them out; `obsolete_paths` lists what the owner can delete.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._folder = (
            Folder(spark, path) if path else OwnFolder(spark, "working-store")
        )
        self._spark, self.path = spark, self._folder.path
        self._expired = self._folder / "_state/expired_days"

    def add(self, df: DataFrame, row_id: Column) -> None:
        """Append rows with a new (`vendor`, `row_id`) key, skipping expired partitions."""
        keyed_df = df.withColumns(
            {"row_id": row_id, "ingest_date": F.to_date("ingest_time")}
        )
        append_missing(
            self._unexpired(keyed_df), self.path, ["vendor", "row_id"], *_DAY
        )

    def rows(self) -> DataFrame:
        return self._unexpired(self._spark.read.parquet(self.path))

    def expire(self, policy: DataFrame, as_of: datetime) -> DataFrame:
        """Apply `policy` and return `rows_before`, `expired` and `rows_after` per partition."""
        partitions = materialize(
            with_expiry(self._day_sizes("rows_before"), policy, as_of)
        )
        partitions.filter("expired").select(*_DAY).write.mode("append").json(
            self._expired.path
        )
        if isinstance(self._folder, OwnFolder):
            self._folder.remove(self.obsolete_paths())
        return partitions.join(self._day_sizes("rows_after"), _DAY, "left").fillna(
            0, "rows_after"
        )

    def obsolete_paths(self) -> list[str]:
        """List the paths of expired partitions that have not been deleted yet."""
        expired_partitions = {
            (f"vendor={vendor}", f"ingest_date={ingest_date}")
            for vendor, ingest_date in (
                self._expired_days().collect() if self._expired.exists() else ()
            )
        }
        return [
            f"{self.path}/{vendor_dir}/{date_dir}"
            for vendor_dir in self._folder.children()
            for date_dir in (self._folder / vendor_dir).children()
            if (unquote(vendor_dir), date_dir) in expired_partitions
        ]

    def _expired_days(self) -> DataFrame:
        return self._spark.read.schema(_DAY_SCHEMA).json(self._expired.path)

    def _unexpired(self, df: DataFrame) -> DataFrame:
        if not self._expired.exists():
            return df
        return lookup_join(df, self._expired_days(), _DAY, "left_anti")

    def _day_sizes(self, count_col: str) -> DataFrame:
        row_ids = self._spark.read.schema(f"row_id string, {_DAY_SCHEMA}").parquet(
            self.path
        )
        return self._unexpired(
            row_ids.groupBy(*_DAY).agg(F.count("*").alias(count_col))
        )
