"""Quarantine invalid input with its raw text and rejection reason instead of failing the job.

Reasons: `malformed` (missing or not strict JSON), `not_object`, `failed_request`, `missing_id`,
`bad_time` and `unknown_feed`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.feeds import normalize
from auditlake.operators.dedupe import first_row_per_key, union_feeds
from auditlake.operators.joins import prefilter_history
from auditlake.sources.log_files import get_invalid_lines
from auditlake.sources.pages import pages_to_records, get_malformed_pages
from auditlake.storage.horizon import Horizon
from auditlake.storage.tables import BatchTable
from auditlake.vocabulary import AUDIT_FEEDS

_ORIGIN_COLUMNS = ("source", "source_id", "position", "vendor")
_SCHEMA = (
    "source string, source_id string, position bigint, vendor string, reason string, raw string,"
    " ingest_time timestamp"
)


def rejected(units: DataFrame) -> DataFrame:
    """Return the records that have a rejection `reason`, projected to the quarantine schema."""
    return units.filter(F.col("reason").isNotNull()).select(
        *_ORIGIN_COLUMNS, "reason", "raw", "ingest_time"
    )


def quarantine(units: DataFrame, path: str) -> DataFrame:
    """Append rejected records to the table at `path`, skipping duplicates, and return the table.

    Records ingested before the table's retention horizon have expired and are not reinserted.
    """
    table = quarantine_table(units.sparkSession, path)
    new_records = Horizon.of(table.folder).unexpired(
        first_row_per_key(rejected(units), _ORIGIN_COLUMNS, ["ingest_time"])
    )
    if table.last_batch() >= 0:
        existing_keys = prefilter_history(
            table.read().select(*_ORIGIN_COLUMNS), new_records, _ORIGIN_COLUMNS
        )
        new_records = new_records.join(
            existing_keys, list(_ORIGIN_COLUMNS), "left_anti"
        )
    table.append(new_records)
    return table.read().drop("batch")


def quarantine_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, _SCHEMA)


def validate_landing(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate all pages, audit feed records and log lines, and return the rejected rows."""
    return union_feeds(
        rejected(normalize(pages_to_records(pages, *AUDIT_FEEDS), AUDIT_FEEDS)),
        rejected(
            get_malformed_pages(pages.filter(~F.col("vendor").isin(*AUDIT_FEEDS)))
        ),
        rejected(get_invalid_lines(lines)),
    )
