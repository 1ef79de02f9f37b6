"""Read an archive of gzipped JSON Lines files partitioned by feed and hour.

Supports both `{feed}/audit/2026/04/10/07/` and `vendor={feed}/year=2026/month=4/day=10/hour=7/`,
even in the same archive. Hours before the retention cutoff (`Horizon`) are expired and skipped.
"""

from collections.abc import Collection, Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions import json_fields as J
from auditlake.functions.json_text import member_value, members, wrap
from auditlake.functions.times import HOUR, utc
from auditlake.session import configure
from auditlake.storage.folders import Folder
from auditlake.storage.horizon import Horizon, later

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")

_TEXT_KEYS = ("id", "created_at", "type", "organization_id")


def read_archive_lines(
    spark: SparkSession,
    root: str,
    vendors: Collection[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read each `line` with its partition columns `vendor, year, month, day, hour`.

    Only partitions for `vendors`, from the `start` hour through the `end` hour, are listed or read.
    """
    folders = list_archive_folders(configure(spark), root, vendors, start, end)
    return _read_lines(spark, folders)


def read_archive_hours(
    spark: SparkSession, root: str, end: datetime | None = None
) -> DataFrame:
    """Return `vendor` and `archive_hour` for each line up to `end`, including expired lines."""
    feeds = _feed_folders(Folder(configure(spark), root))
    folders = [
        path for _, feed in feeds for path in _hour_folders_between(feed, None, end)
    ]
    return _read_lines(spark, folders).select(
        "vendor", archive_hour().alias("archive_hour")
    )


def list_archive_folders(
    spark: SparkSession,
    root: str,
    vendors: Collection[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> list[str]:
    """List the folders covering exactly the unexpired hours of `vendors` from `start` to `end`."""
    archive = Folder(spark, root)
    horizon = Horizon.of(archive)
    return [
        path
        for vendor, folder in _feed_folders(archive)
        if vendors is None or vendor in vendors
        for path in _hour_folders_between(
            folder, later(start and utc(start), horizon.cut(vendor)), end
        )
    ]


def list_expired_folders(spark: SparkSession, root: str) -> list[str]:
    """List the folders older than the archive's retention cutoff, which readers skip."""
    archive = Folder(spark, root)
    horizon = Horizon.of(archive)
    return [
        path
        for vendor, folder in _feed_folders(archive)
        if (cutoff := horizon.cut(vendor))
        for path in _hour_folders_between(folder, None, cutoff - HOUR)
    ]


def archive_hour() -> Column:
    """Return the start timestamp of the hourly partition for a `read_archive_lines` row."""
    return F.try_make_timestamp(*HOUR_PARTITION_COLUMNS, F.lit(0), F.lit(0))


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Extract common top-level fields from the `read_archive_lines` rows that are JSON objects.

    Keys match case-insensitively, and the last occurrence of a duplicate key is used. `actor` is
    JSON text and `raw_event` is the full line. Rows are not deduplicated.
    """
    valid_lines = J.with_fields(
        lines, "line", {"reason": J.parse_error_reason()}
    ).filter(F.col("reason").isNull())
    keys = F.transform(F.json_object_keys("line"), lambda key: F.lower(key))
    field_values = {
        key: member_value("members", "keys", key) for key in (*_TEXT_KEYS, "actor")
    }
    extracted = valid_lines.withColumns(
        {"members": members("line"), "keys": keys}
    ).withColumns({"actor": field_values.pop("actor"), "known": wrap(**field_values)})
    return J.with_fields(
        extracted, "known", {key: J.text(key) for key in _TEXT_KEYS}
    ).select(
        "vendor",
        *HOUR_PARTITION_COLUMNS,
        *_TEXT_KEYS,
        F.nullif("actor", F.lit("null")).alias("actor"),
        F.col("line").alias("raw_event"),
    )


def _read_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    reader = spark.read.schema("line string").option("recursiveFileLookup", "true")
    path = F.replace(F.col("_metadata.file_path"), F.lit("/audit/"), F.lit("/"))

    def partition_value(levels_up: int) -> Column:
        return F.substring_index(
            F.try_element_at("path", F.lit(-1 - levels_up)), "=", -1
        )

    hour_columns = (
        partition_value(4 - i).try_cast("int").alias(name)
        for i, name in enumerate(HOUR_PARTITION_COLUMNS)
    )
    lines = reader.text(folders).withColumn("path", F.split(path, "/"))
    return lines.select(partition_value(5).alias("vendor"), *hour_columns, "line")


def _feed_folders(archive: Folder) -> Iterator[tuple[str, Folder]]:
    return (
        (name.removeprefix("vendor="), archive / name) for name in archive.children()
    )


def _hour_folders_between(
    feed_folder: Folder, start: datetime | None, end: datetime | None
) -> Iterator[str]:
    lower, upper = (utc(time).timetuple()[:4] if time else () for time in (start, end))
    return _folders_between(feed_folder, lower, upper)


def _folders_between(
    folder: Folder, lower: tuple[int, ...], upper: tuple[int, ...]
) -> Iterator[str]:
    """Yield the highest-level folders that fall entirely within the inclusive bounds.

    Each bound holds the remaining time partition values, or is empty if unbounded.
    """
    if not lower and not upper:
        yield folder.path
        return
    for name in folder.children():
        value = name.rpartition("=")[2]
        if name == "audit":
            yield from _folders_between(folder / name, lower, upper)
        elif value.isdecimal():
            partition = (int(value),)
            if lower[:1] <= partition and (not upper or partition <= upper[:1]):
                child_bounds = (
                    bound[1:] if bound[:1] == partition else ()
                    for bound in (lower, upper)
                )
                yield from _folders_between(folder / name, *child_bounds)
