"""Load a folder of downloaded log files into the event store, and report each line's outcome."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.feeds import normalize
from auditlake.ingest.loading import forward_units
from auditlake.operators.dedupe import ARRIVAL_ORDER, union_feeds
from auditlake.operators.joins import lookup_join
from auditlake.sources import log_files
from auditlake.storage.event_store import EventStore
from auditlake.storage.folders import materialize
from auditlake.vocabulary import LOGS_FEED


def load_log_folder(store: EventStore, folder: str, pages: DataFrame) -> DataFrame:
    """Load unseen records from the files in `folder` that are listed in the manifest in `pages`.

    Returns `file_id, line_no, line` for each non-blank line, with its `outcome`: the first of
    `malformed`, `not_object`, `unlisted`, `unusable`, `duplicate` and `stored` that applies. The
    last two have an `event_id` and `event_time`. Invalid lines are quarantined. Unlisted records
    are not, since a later run loads them once their file appears in the manifest.
    """
    lines = log_files.read_log_files(store.spark, folder)
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(string.whitespace)))
    lines = materialize(log_files.validate_lines(trimmed))
    manifest = log_files.manifest(pages)
    is_object = F.col("reason").isNull()
    records = log_files.record_units(lines.filter(is_object).drop("reason"), manifest)
    records = materialize(normalize(records, [LOGS_FEED]))
    invalid_records = log_files.lines_to_records(
        lookup_join(lines.filter(~is_object), manifest, ["file_id"], "left")
    )
    with store.running(LOGS_FEED, "load") as run:
        forward_units(store, run, union_feeds(records, invalid_records))

    join_keys = ["event_id", *ARRIVAL_ORDER]
    stored = (
        store.ledger(LOGS_FEED)
        .select(*join_keys, F.lit("stored").alias("fate"))
        .distinct()
    )
    is_valid = F.col("reason").isNull()
    dedupe_outcome = F.coalesce("fate", F.lit("duplicate"))
    record_outcomes = records.join(stored, join_keys, "left").select(
        F.col("source_id").alias("file_id"),
        F.col("position").alias("line_no"),
        F.when(is_valid, dedupe_outcome).otherwise("unusable").alias("fate"),
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("event_id", "event_time")
        ),
    )
    outcome = F.coalesce("reason", "fate", F.lit("unlisted")).alias("outcome")
    return lines.join(record_outcomes, ["file_id", "line_no"], "left").select(
        "file_id", "line_no", "line", outcome, "event_id", "event_time"
    )
