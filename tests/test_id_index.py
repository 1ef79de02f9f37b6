"""Tests that the cost of checking a batch against the ID index scales with the batch size."""

from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from auditlake.analytics import reports
from auditlake.ingest import ticks
from auditlake.plans import dashboards, warehouse
from auditlake.storage import key_filters
from auditlake.storage.daily_report import refresh_daily_report
from auditlake.storage.event_store import EventStore
from auditlake.storage.event_table import open_table
from auditlake.storage.folders import Folder
from auditlake.storage.id_files import IdIndex
from auditlake.vocabulary import ACTIVITY_FEED
from tests.building import (
    NOON,
    activity,
    at,
    get_file_mtimes,
    events,
    write_landing_file,
    message,
    corrupt_files,
    write_tables,
)
from tests.comparing import assert_rows, rows, values

HISTORY_SIZE = 70_000
ID_INDEX = IdIndex("event_id string", ("event_id",))


def make_numbered_events(spark, start, end):
    return spark.range(start, end).select(
        F.lit(ACTIVITY_FEED).alias("vendor"),
        F.concat(F.lit("event_"), "id").alias("event_id"),
        *(F.lit(at(days=-1)).alias(name) for name in ("event_time", "ingest_time")),
        F.lit("0").alias("sequence"),
    )


def make_incoming_events(spark, *event_ids):
    return events(spark, *({"event_id": event_id} for event_id in event_ids))


def local_files(df) -> set[str]:
    return {urlparse(uri).path for uri in df.inputFiles()}


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory) -> str:
    folder = Folder(spark, tmp_path_factory.mktemp("ids"))
    ID_INDEX.write(make_numbered_events(spark, 0, 300_000).select("event_id"), folder)
    return folder.path


def test_index_lookup_skips_files_without_matching_ids(spark, indexed):
    assert len(ID_INDEX.read(spark, [indexed]).inputFiles()) == 32
    assert (
        len(
            ID_INDEX.read_for(make_numbered_events(spark, 7, 8), [indexed]).inputFiles()
        )
        == 1
    )
    overlapping_batch = make_numbered_events(spark, 299_998, 301_000)
    candidate_ids = ID_INDEX.read_for(overlapping_batch, [indexed])
    assert (
        len(candidate_ids.inputFiles()) <= 3
        and candidate_ids.join(overlapping_batch, "event_id").count() == 2
    )


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    def count_matches(filters, start, end):
        return key_filters.probe_bloom_filters(
            filters, make_numbered_events(spark, start, end), ID_INDEX.keys
        ).count()

    sparse_keys = make_numbered_events(spark, 0, 300).select(
        "event_id", key_filters.key_hash(ID_INDEX.keys)
    )
    assert (
        count_matches(
            key_filters.build_bloom_filters(sparse_keys, F.lit(10**9)), 0, 300
        )
        == 300
    )
    keys_at_capacity = make_numbered_events(spark, 0, 64 * 1536).select(
        key_filters.key_hash(ID_INDEX.keys)
    )
    assert (
        count_matches(
            key_filters.build_bloom_filters(keys_at_capacity, F.lit(64 * 1536)),
            -100_000,
            0,
        )
        <= 20
    )


def test_batch_too_large_to_broadcast_falls_back_to_full_scan(
    spark, indexed, monkeypatch
):
    monkeypatch.setattr(key_filters, "MAX_PROBES", 10)
    assert (
        ID_INDEX.read_for(make_numbered_events(spark, 0, 11), [indexed]).count()
        == 300_000
    )


def test_tick_skips_most_files_of_a_large_ledger(spark, out):
    store = EventStore(spark, out)
    batch = make_incoming_events(spark, "event_5", "new")
    store.replace_state(
        ACTIVITY_FEED, "import", NOON, make_numbered_events(spark, 0, HISTORY_SIZE)
    )
    skipped_files = local_files(store.ledger(ACTIVITY_FEED)) - local_files(
        store.ledger(ACTIVITY_FEED, batch)
    )
    assert len(skipped_files) == 15
    corrupt_files(*skipped_files)
    runs = [ticks.tick(store, ACTIVITY_FEED, batch, NOON) for _ in range(2)]
    assert [(run.forwarded, run.skipped_duplicate) for run in runs] == [(1, 1), (0, 2)]


def test_refresh_skips_old_partitions_and_most_id_files(spark, out):
    def refresh(batch):
        report = refresh_daily_report(batch, out, reports.hourly_volume, "hour")
        return report.select("hour", "event_count")

    history = make_numbered_events(spark, 0, HISTORY_SIZE)
    refresh(history)
    batch = make_incoming_events(spark, "event_5", "new").select(*history.columns)
    required_files = local_files(open_table(spark, f"{out}/events").ids_for(batch))
    corrupt_files(
        *(
            path
            for path in get_file_mtimes(f"{out}/events").keys() - required_files
            if "_filters" not in path
        )
    )
    assert len(required_files) == 1
    assert_rows(refresh(batch), [(at(days=-1), HISTORY_SIZE), (NOON, 1)])


def test_reports_prune_date_partitions_when_merging_unloaded_messages(spark, tmp_path):
    def make_login(
        message_number, event_id, arrival_minute, event_time, outcome="failed"
    ):
        payload = activity(
            event_id,
            event_time,
            type=f"sso_login_{outcome}",
            actor={"email_address": event_id},
        )
        return message(message_number, ACTIVITY_FEED, at(arrival_minute), payload)

    def run_report(input_dir):
        return dashboards.failed_auth(spark, str(input_dir), as_of=at(60))

    old_event_time = at(days=-9)
    live_dir = tmp_path / "live"
    loaded_messages = [
        make_login(1, "old", 0, old_event_time),
        make_login(2, "moves_in", 5, old_event_time),
        make_login(3, "moves_out", 5, NOON),
        make_login(4, "withdrawn", 5, NOON),
        make_login(5, "stays", 5, NOON),
    ]
    pending_messages = [
        make_login(6, "moves_in", 1, NOON),
        make_login(7, "moves_out", 1, old_event_time),
        make_login(8, "withdrawn", 1, NOON, "succeeded"),
        make_login(9, "stays", 9, old_event_time),
        make_login(10, "old", 9, NOON),
        *[make_login(11, "new", 9, NOON)] * 2,
    ]
    write_landing_file(live_dir, "bus_messages.parquet", loaded_messages)
    warehouse.flatten_message_table(spark, str(live_dir), cuts=[], out=str(live_dir))
    corrupt_files(
        *live_dir.glob("bus_messages.parquet/*"),
        *live_dir.rglob(f"*={old_event_time.date()}/part-*"),
    )
    write_landing_file(live_dir, "bus_messages.parquet", pending_messages)

    merged_report = run_report(live_dir)
    assert values(merged_report, "user_email") == ["moves_in", "new", "stays"]
    assert rows(merged_report) == rows(
        run_report(
            write_tables(
                tmp_path / "raw", bus_messages=loaded_messages + pending_messages
            )
        )
    )
