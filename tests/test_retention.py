"""Readers never return expired payloads, whether or not the files have been deleted."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from auditlake.feeds import with_feed_fields
from auditlake.ingest.flatten import flatten_messages, standard_events
from auditlake.ingest.ticks import tick_landed
from auditlake.plans import operations, warehouse
from auditlake.plans.inputs import read_events
from auditlake.sinks.archive import read_archived_events
from auditlake.sinks.dead_letters import DeadLetterStore
from auditlake.sinks.delivery import FileReceiver
from auditlake.sinks.envelopes import ENVELOPE_FIELDS
from auditlake.sinks.quarantine import quarantine_table
from auditlake.sinks.retention import PersistentStores, compute_retention_horizon
from auditlake.sinks.targets import ArchiveSink, MessageSink
from auditlake.sources.tables import read_table
from auditlake.storage.event_store import EventStore
from auditlake.storage.folders import Folder, OwnFolder
from auditlake.storage.horizon import Horizon
from auditlake.vocabulary import ACTIVITY_FEED, AUDIT_FEED
from tests.building import (
    NOON,
    activity,
    at,
    get_file_mtimes,
    make_df,
    message,
    page,
    write_tables,
)
from tests.comparing import assert_rows, rows, values

POLICY = [(ACTIVITY_FEED, None, 60, 10)]


def read_all_stored_text(directory: str) -> str:
    files = map(pq.ParquetFile, get_file_mtimes(directory, "part-*.parquet"))
    tables = (str(file.read().to_pylist()) for file in files)
    lines = (
        gzip.decompress(Path(path).read_bytes())
        for path in get_file_mtimes(directory, "*.gz")
    )
    return "".join([*tables, *map(bytes.decode, lines)])


def test_retention_horizon_follows_policy_and_is_monotonic(spark, out):
    retention_days = {ACTIVITY_FEED: 10, AUDIT_FEED: 0, "ageless": 2**31 - 1}
    policy_df = make_df(
        spark,
        "feed_state",
        [(name, None, 60, days) for name, days in retention_days.items()],
    )
    store = Folder(spark, out)
    for as_of in (NOON, at(days=-5), NOON):
        compute_retention_horizon(policy_df, as_of).publish(store)
    cutoffs = [
        Horizon.of(store).cut(vendor) for vendor in (*retention_days, "unlisted")
    ]
    assert cutoffs == [at(days=-10), None, None, at(days=-365)]
    assert store.glob("_retention/version=*") == ["_retention/version=0"]


def test_expired_forwarder_output_is_hidden_from_all_readers(spark, tmp_path, out):
    folder = OwnFolder(spark, "forwarder")
    tomorrow = at(days=1)
    store_paths = {
        "archive": "archive",
        "messages": "bus_messages.parquet",
        "store": "state",
    }
    store_paths = {
        option: f"{folder.path}/{name}" for option, name in store_paths.items()
    }
    expiring_records = [
        activity("old", NOON),
        {"id": "timeless"},
        activity("ahead", at(days=900)),
    ]
    pages = [
        page(
            1,
            ACTIVITY_FEED,
            NOON,
            [record | {"text": "bygone"} for record in expiring_records],
        ),
        page(
            2, ACTIVITY_FEED, tomorrow, [activity("new", tomorrow), {"id": "timeless"}]
        ),
    ]
    input_dir = write_tables(tmp_path / "in", api_pages=pages, feed_state=POLICY)

    def write_to_both_sinks(run, new_events):
        ArchiveSink(store_paths["archive"])(run, new_events)
        MessageSink(store_paths["messages"])(run, new_events)

    store = EventStore(spark, store_paths["store"], write_to_both_sinks)
    tick_landed(store, ACTIVITY_FEED, input_dir, [NOON, tomorrow])
    mtimes_before = get_file_mtimes(folder.path, "part-*")
    obsolete_paths = values(
        operations.expire_stores(spark, input_dir, as_of=at(days=11), **store_paths),
        "path",
    )
    assert mtimes_before.items() <= get_file_mtimes(folder.path, "part-*").items()

    assert values(operations.scan_archive(spark, store_paths["archive"]), "id") == [
        "new"
    ]
    for events_df in (
        read_archived_events(spark, store_paths["archive"], ACTIVITY_FEED),
        operations.restore_store(
            spark, store_paths["archive"], out=out, feeds=[ACTIVITY_FEED]
        ),
        read_events(spark, folder.path, [ACTIVITY_FEED]),
        store.events(),
    ):
        assert values(events_df, "event_id") == ["new"]
    assert values(
        operations.quarantine_summary(spark, store_paths["store"]), "units"
    ) == [1]
    options = {
        "archive": store_paths["archive"],
        "store": store_paths["store"],
        "feeds": [ACTIVITY_FEED],
    }
    status_df = operations.check_archive(spark, input_dir, repair=True, **options)
    assert values(status_df, "status") == ["archived", "expired", "unrecorded"]

    assert "bygone" in read_all_stored_text(folder.path)
    folder.remove(obsolete_paths)
    assert tick_landed(store, ACTIVITY_FEED, input_dir, [at(days=12)])[0].forwarded == 0
    assert (
        "bygone" not in read_all_stored_text(folder.path)
        and store.ledger(ACTIVITY_FEED).count() == 2
    )


def test_row_level_expiry_is_not_undone_by_reload_or_replay(spark, tmp_path, out):
    class FailingReceiver(FileReceiver):
        def offer(self, vendor, batch_hour, event_count, attempt):
            raise ConnectionError("collector is down")

    messages = [
        message(1, ACTIVITY_FEED, at(1), activity("old", NOON, text="bygone")),
        message(2, ACTIVITY_FEED, at(1), "bygone {"),
        message(3, ACTIVITY_FEED, at(2), activity("on_the_cut", NOON)),
        message(4, ACTIVITY_FEED, at(2), activity("other_date", at(days=-1))),
        message(5, "unlisted", at(1), None),
    ]
    input_dir = write_tables(tmp_path / "in", bus_messages=messages, feed_state=POLICY)
    folder = OwnFolder(spark, "stores")
    policy_df = read_table(spark, input_dir, "feed_state")
    lake_dir = f"{folder.path}/lake"
    dead_letter_store = DeadLetterStore(spark, f"{folder.path}/delivery")
    warehouse.flatten_message_table(spark, input_dir, cuts=[], out=lake_dir)
    outgoing_df = with_feed_fields(
        standard_events(spark, lake_dir), [ACTIVITY_FEED], ENVELOPE_FIELDS
    )
    dead_letter_store.deliver(outgoing_df, FailingReceiver(out), at(60))

    stores = PersistentStores(
        spark, standard=lake_dir, dead_letters=dead_letter_store.root
    )
    as_of = at(2, days=10)
    unaffected_mtimes = get_file_mtimes(
        lake_dir, f"event_date={at(days=-1).date()}/*.parquet"
    )
    obsolete_paths = stores.expire(policy_df, as_of)
    mtimes_after = get_file_mtimes(folder.path, "*")
    assert (
        stores.expire(policy_df, as_of) == obsolete_paths
        and get_file_mtimes(folder.path, "*") == mtimes_after
    )
    for events_df in (
        read_events(spark, lake_dir, [ACTIVITY_FEED]),
        dead_letter_store.letters(),
    ):
        assert values(events_df, "event_id") == ["on_the_cut", "other_date"]

    folder.remove(obsolete_paths)
    replayed_messages = [
        *messages,
        message(6, ACTIVITY_FEED, at(days=5), activity("old", NOON, text="bygone")),
    ]
    flatten_messages(make_df(spark, "bus_messages", replayed_messages), lake_dir)
    assert "bygone" not in read_all_stored_text(folder.path)
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= get_file_mtimes(lake_dir).items()
    )
    assert values(
        quarantine_table(spark, f"{lake_dir}/quarantine").read(), "source_id"
    ) == ["5"]

    PersistentStores(spark, dead_letters=dead_letter_store.root).expire(
        policy_df.limit(0), at(3, days=14)
    )
    receipts_df = dead_letter_store.deliver(
        outgoing_df.limit(0), FileReceiver(out), at(4, days=14)
    )
    assert rows(receipts_df, "outcome") == [("expired",)] and not Path(out).exists()


def test_expire_raises_for_missing_store(spark, out):
    with pytest.raises(FileNotFoundError):
        PersistentStores(spark, standard=out).expire(
            make_df(spark, "feed_state", POLICY), NOON
        )


def test_missing_archive_file_is_detected_and_repaired(spark, tmp_path, out):
    pages = [
        page(n, ACTIVITY_FEED, at(60 * n), [activity(f"e{n}", at(60 * n))])
        for n in range(3)
    ]
    input_dir = write_tables(tmp_path / "in", api_pages=pages)
    archive = OwnFolder(spark, "archive")
    store = EventStore(spark, f"{out}/state", ArchiveSink(archive.path))
    tick_landed(store, ACTIVITY_FEED, input_dir, [NOON, at(60)])
    archive.remove(get_file_mtimes(archive.path, "hour=12"))
    mtimes_before = get_file_mtimes(archive.path, "part-*")

    def run_archive_check(**options):
        base_options = {
            "archive": archive.path,
            "store": store.root.path,
            "feeds": [ACTIVITY_FEED],
        }
        status_df = operations.check_archive(
            spark, input_dir, **base_options, **options
        )
        return [status for _, status in sorted(rows(status_df, "event_id", "status"))]

    assert (
        run_archive_check()
        == run_archive_check(repair=True, out=out)
        == ["lost", "archived", "unrecorded"]
    )
    mtimes_after = get_file_mtimes(archive.path, "part-*")
    assert run_archive_check(repair=True) == ["archived", "archived", "unrecorded"]
    assert (
        mtimes_before.items()
        < mtimes_after.items()
        == get_file_mtimes(archive.path, "part-*").items()
    )
    assert values(
        read_archived_events(spark, archive.path, ACTIVITY_FEED), "event_id"
    ) == ["e0", "e1"]
    summary_df = spark.read.parquet(f"{out}/summary").select(
        "status", "event_count", "earliest"
    )
    assert_rows(
        summary_df,
        [("lost", 1, NOON), ("archived", 1, at(60)), ("unrecorded", 1, at(120))],
    )
