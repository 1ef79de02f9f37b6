"""Ticks track which landing files they have consumed and read only the files they need."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from auditlake.ingest import landing_index, state, ticks
from auditlake.ingest.landing_index import LandingIndex
from auditlake.storage.event_store import EventStore
from auditlake.vocabulary import ACTIVITY_FEED, CHATS_FEED, LOGS_FEED
from tests.building import (
    NOON,
    activity,
    make_arrow_table,
    as_json,
    at,
    make_df,
    write_landing_file,
    page,
    corrupt_files,
    transcript,
)
from tests.comparing import values


@pytest.fixture
def store(spark, out) -> EventStore:
    return EventStore(spark, out)


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landed 100%"


def land_page(landing: Path, fetched_at, *elements, vendor=ACTIVITY_FEED) -> Path:
    page_number = len(list(landing.glob("api_pages.parquet/*"))) + 1
    write_landing_file(
        landing,
        "api_pages.parquet",
        [page(page_number, vendor, fetched_at, list(elements))],
    )
    return landing / f"api_pages.parquet/{page_number}.parquet"


def tick(store: EventStore, landing: Path, minutes: int) -> tuple[int, int]:
    (run,) = ticks.tick_landed(store, ACTIVITY_FEED, str(landing), [at(minutes)])
    return run.forwarded, run.skipped_duplicate


def test_late_arriving_pages_are_ingested_and_parsed_once(store, landing):
    initial_files = [
        land_page(
            landing, at(days=-3), activity("due_later", at(3)), activity("a", at(-30))
        ),
        land_page(landing, at(-1), activity("a", at(-30))),
        land_page(landing, at(4), activity("fetched_later", at(-1))),
    ]
    assert tick(store, landing, 0) == (1, 1)

    corrupt_files(*initial_files)
    land_page(
        landing, at(-20), activity("late", at(-21)), activity("behind_window", at(-36))
    )
    land_page(landing, at(days=-400), activity("very_late", at(-35)))
    assert tick(store, landing, 5) == (4, 2)
    expected = ["a", "due_later", "fetched_later", "late", "very_late"]
    assert values(store.forwarded(), "event_id") == expected

    store.compact(ACTIVITY_FEED)
    assert store.consumed(ACTIVITY_FEED).count() == 5 and tick(store, landing, 10) == (
        0,
        2,
    )


def test_failed_run_does_not_mark_files_consumed(spark, store, landing, out):
    def failing_sink(run, events):
        raise ConnectionError("collector is down")

    land_page(landing, at(-1), activity("a", at(-1)))
    tick(store, landing, 0)
    land_page(landing, at(-50), activity("b", at(2)), {"id": "timeless"})
    with pytest.raises(ConnectionError):
        tick(EventStore(spark, out, failing_sink), landing, 5)
    with patch.object(ticks, "quarantine", side_effect=OSError), pytest.raises(OSError):
        tick(store, landing, 5)
    assert store.consumed(ACTIVITY_FEED).count() == 1 and tick(store, landing, 10) == (
        1,
        1,
    )
    assert values(
        spark.read.parquet(store.quarantine_path(ACTIVITY_FEED)), "reason"
    ) == ["bad_time"]


def test_files_are_reprocessed_after_modification_or_state_reset(store, landing):
    page_file = land_page(landing, at(-1), activity("a", at(-1)))
    page_file = page_file.rename(page_file.with_name("odd [name] {1}*.parquet"))
    tick(store, landing, 0)
    updated_events = [activity("a", at(-1)), activity("b", at(-2))]
    pq.write_table(
        make_arrow_table("api_pages", [page(1, ACTIVITY_FEED, at(-1), updated_events)]),
        page_file,
    )
    assert tick(store, landing, 5) == (1, 1)
    state.reset_feed(store, ACTIVITY_FEED)
    assert tick(store, landing, 10) == (2, 0)


@pytest.mark.parametrize(
    ("vendor", "sync"), [(CHATS_FEED, ticks.sync_chats), (LOGS_FEED, ticks.sync_logs)]
)
def test_sync_ingests_late_listings_and_reads_only_required_content_files(
    store, landing, vendor, sync
):
    def make_listing(item_id, timestamp):
        return {
            "id": item_id,
            "updated_at": timestamp.isoformat(),
            "end_time": timestamp.isoformat(),
        }

    for i, item_id in enumerate(["now", "never", "later", "late"]):
        event = activity(item_id, at(-1))
        write_landing_file(
            landing,
            "chat_transcripts.parquet",
            [transcript(i, item_id, at(-1), [event])],
        )
        write_landing_file(landing, "log_lines.parquet", [(item_id, 1, as_json(event))])
    listings = make_listing("now", at(-30)), make_listing("later", at(3))
    first_page_file = land_page(landing, at(-1), *listings, vendor=vendor)
    sync(store, str(landing), NOON)
    assert values(store.forwarded(), "event_id") == ["now"]

    corrupt_files(first_page_file, *landing.glob("[cl]*/[12].parquet"))
    land_page(landing, at(days=-3), make_listing("late", at(-2)), vendor=vendor)
    sync(store, str(landing), at(5))
    assert values(store.forwarded(), "event_id") == ["late", "later", "now"]


def test_index_tracks_table_changes_and_scans_each_file_once(spark, landing, out):
    def make_log_lines(*file_ids):
        return [(file_id, 1, "{}") for file_id in file_ids]

    def get_input_files(*file_ids):
        index = LandingIndex(spark, out, str(landing), "log_lines", "file_id")
        matched_df = index.rows_for(
            make_df(spark, "log_lines", make_log_lines(*file_ids))
        )
        return sorted(path.rpartition("/")[2] for path in matched_df.inputFiles())

    for file_rows in (
        make_log_lines(*map(str, range(20_000))),
        make_log_lines("a", "b"),
        [],
        make_log_lines("b", "7"),
    ):
        write_landing_file(landing, "log_lines.parquet", file_rows)
    with patch.object(
        landing_index, "scan_table", wraps=landing_index.scan_table
    ) as scan_spy:
        assert (
            get_input_files("7") == ["1.parquet", "4.parquet"]
            and get_input_files("absent") == []
        )
        rewritten_file = landing / "log_lines.parquet/2.parquet"
        pq.write_table(
            make_arrow_table("log_lines", make_log_lines("c")), rewritten_file
        )
        assert get_input_files("a", "b") == ["4.parquet"] and get_input_files("c") == [
            "2.parquet"
        ]
    assert [len(call.kwargs["files"]) for call in scan_spy.call_args_list] == [4, 1]
