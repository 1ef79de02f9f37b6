"""Tests for how many times payloads are shuffled. All IDs and payloads are synthetic."""

import random
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from auditlake.feeds import normalize
from auditlake.ingest.flatten import flatten_messages, get_standard_table
from auditlake.ingest.polls import poll_events
from auditlake.ingest.restore import restore_feeds
from auditlake.ingest.ticks import commit_content
from auditlake.operators.places import filter_by_positions, with_row_positions
from auditlake.plans.forwarding import deliver_hourly_batches
from auditlake.sinks.archive import archive_events, read_archived_events
from auditlake.sinks.dead_letters import DeadLetterStore
from auditlake.sinks.delivery import FileReceiver, deliver
from auditlake.sinks.envelopes import ENVELOPE_FIELDS
from auditlake.sources.log_files import read_log_files
from auditlake.sources.messages import message_copies
from auditlake.sources.pages import pages_to_records
from auditlake.storage.event_store import EventStore
from auditlake.storage.folders import materialize, write_table
from auditlake.streaming.lateness import BoundedDeduplicator
from auditlake.streaming.runtime import read_landing
from auditlake.vocabulary import ACTIVITY_FEED
from tests import building as B
from tests.comparing import rows, values

COUNT, SIZE = 100, 40_000


def make_large_messages(start_index: int = 0) -> list[tuple]:
    """Build messages for distinct events in one hour, with random padding to resist shuffle compression."""
    random_bytes = random.Random(start_index).randbytes
    timestamp = B.at(start_index)
    return [
        B.message(
            f"{n:04}",
            ACTIVITY_FEED,
            timestamp,
            B.activity(f"e{n}", timestamp, pad=random_bytes(SIZE // 2).hex()),
        )
        for n in range(start_index, start_index + COUNT)
    ]


def materialize_copies(spark, messages: list[tuple]):
    messages_df = B.make_df(spark, "bus_messages", messages)
    return materialize(
        message_copies(messages_df, [ACTIVITY_FEED], [*ENVELOPE_FIELDS, "raw"])
    )


@pytest.fixture
def shuffles(spark, set_conf):
    """Measure an action's shuffle writes as a multiple of the `make_large_messages` payload size."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    jvm_sc = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        # Run a trivial job, since executor metrics are refreshed when a job ends.
        spark.range(1).collect()
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure_shuffle_ratio(action) -> float:
        bytes_before = get_shuffle_write_bytes()
        action()
        return (get_shuffle_write_bytes() - bytes_before) / (COUNT * SIZE)

    return measure_shuffle_ratio


@pytest.mark.parametrize("max_bytes", [0, 10**6])
def test_filter_by_positions_supports_semi_and_anti_joins(spark, out, max_bytes):
    source_df = write_table(
        spark.range(900).withColumn("part", F.col("id") % 3), out, "part"
    )
    indexed_df = with_row_positions(source_df.filter("id > 4"))
    positions_df = indexed_df.filter("id % 7 < 3")
    for join_type, keep_matches in {"left_semi": True, "left_anti": False}.items():
        actual_ids = values(
            filter_by_positions(indexed_df, positions_df, join_type, max_bytes), "id"
        )
        assert sorted(actual_ids) == [
            n for n in range(5, 900) if (n % 7 < 3) == keep_matches
        ]


def test_incremental_delivery_shuffles_envelopes_only_for_batching(
    spark, out, shuffles, set_conf
):
    store = DeadLetterStore(spark, out)
    receiver = FileReceiver(f"{out}/sent")
    history_df = materialize_copies(
        spark, [B.message(0, ACTIVITY_FEED, B.NOON, B.activity("e", B.NOON))]
    )
    history_df = history_df.crossJoin(spark.range(20_000)).withColumn(
        "event_id", F.expr("md5(string(id))")
    )
    incoming_df = materialize_copies(spark, make_large_messages(COUNT))
    overlap_df = incoming_df.filter(f"event_id = 'e{COUNT}'")
    # The receipts fit under this broadcast threshold, but the previously seen IDs do not.
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "32k"})
    store.deliver(history_df.drop("id").union(overlap_df), receiver, B.at(days=1))
    assert shuffles(lambda: store.deliver(incoming_df, receiver, B.at(days=2))) < 1.5
    assert sorted(values(store.receipts(), "event_count")) == [1, COUNT - 1, 20_000]


def test_archiving_shuffles_payloads_only_to_partition_by_hour(spark, out, shuffles):
    messages = make_large_messages()
    archive_events(materialize_copies(spark, messages[:2]), out, ACTIVITY_FEED)
    events_df = materialize_copies(spark, messages + messages[-3:])
    assert shuffles(lambda: archive_events(events_df, out, ACTIVITY_FEED)) < 1.5
    archived_payloads = values(
        read_archived_events(spark, out, ACTIVITY_FEED), "payload"
    )
    assert sorted(archived_payloads) == sorted(row[4] for row in messages)


def test_large_hourly_partition_is_archived_by_multiple_tasks(spark, out, set_conf):
    set_conf({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"})
    messages = make_large_messages()
    archive_events(materialize_copies(spark, messages), out, ACTIVITY_FEED)
    assert len(B.get_file_mtimes(out, "*.gz")) > 1
    archived_payloads = values(
        read_archived_events(spark, out, ACTIVITY_FEED), "payload"
    )
    assert sorted(archived_payloads) == sorted(row[4] for row in messages)


def test_commit_content_shuffles_payloads_only_to_partition_by_date(
    spark, out, shuffles
):
    def commit(records_df):
        with store.running(ACTIVITY_FEED, "tick", B.NOON) as run:
            commit_content(store, run, records_df)

    def materialize_records(indexed_messages):
        pages = [
            B.page(n, ACTIVITY_FEED, B.NOON, f'{{"data":[{row[4]}]}}')
            for n, row in indexed_messages
        ]
        records_df = pages_to_records(
            B.make_df(spark, "api_pages", pages), ACTIVITY_FEED
        )
        return materialize(normalize(records_df, [ACTIVITY_FEED]))

    store = EventStore(spark, out)
    messages = make_large_messages()
    commit(materialize_records(enumerate(messages[:2])))
    records_df = materialize_records(enumerate(messages + messages[-3:]))
    assert shuffles(lambda: commit(records_df)) < 1.5
    assert store.state(ACTIVITY_FEED).skipped_duplicate == 5
    assert sorted(values(store.forwarded(), "raw")) == sorted(
        row[4] for row in messages
    )


def test_flattening_shuffles_payloads_only_to_partition_by_date(spark, out, shuffles):
    messages = make_large_messages()
    messages_df = B.make_df(spark, "bus_messages", messages + messages[-3:])
    assert shuffles(lambda: flatten_messages(messages_df, out)) < 1.5
    stored_payloads = values(get_standard_table(spark, out).read(), "raw")
    assert sorted(stored_payloads) == sorted(row[4] for row in messages)


def test_delivery_parallelism_scales_with_data_size(spark, tmp_path, out):
    class TaskRecordingReceiver(FileReceiver):
        def send(self, name, body):
            (tmp_path / f"task-{TaskContext.get().partitionId()}").touch()
            FileReceiver.send(self, name, body)

    num_cores = spark.sparkContext.defaultParallelism
    events_df = B.events(spark, *[{}] * (40 * num_cores))
    events_df = events_df.withColumns(dict.fromkeys(ENVELOPE_FIELDS, F.lit("")))
    store = DeadLetterStore(spark, out)
    receipts_df = store.deliver(
        events_df, TaskRecordingReceiver(f"{out}/sent"), B.at(days=1), part_bytes=100
    )
    assert values(receipts_df, "outcome") == ["delivered"]
    assert len(list(tmp_path.glob("task-*"))) > 2 * num_cores


def test_bounded_deduplication_does_not_shuffle_accepted_payloads(
    spark, tmp_path, out, shuffles
):
    messages = make_large_messages()
    duplicate = ("9999", *messages[0][1:])
    B.write_landing_file(
        tmp_path, "bus_messages", [*messages, messages[5], duplicate, duplicate]
    )
    deduplicator = BoundedDeduplicator(
        read_landing(spark, str(tmp_path), "bus_messages"), out
    )
    assert shuffles(lambda: deduplicator.start().awaitTermination()) < 0.5
    assert sorted(values(deduplicator.accepted.read(), "raw")) == sorted(
        row[4] for row in messages
    )
    assert rows(deduplicator.set_aside.read(), "reason", "raw") == [
        ("duplicate", duplicate[4])
    ]


def test_delivery_limits_arrow_batch_size(spark, out):
    batches_df = spark.range(100, numPartitions=1).select(
        F.col("id").cast("string").alias("name"),
        F.repeat(F.lit("x"), 400_000).alias("body"),
    )
    original_map_in_arrow = type(batches_df).mapInArrow

    def check_batch_size(record_batch):
        assert record_batch.nbytes < 10_000_000
        return record_batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda record_batches: func(map(check_batch_size, record_batches)),
            schema,
        )

    with patch.object(type(batches_df), "mapInArrow", checked_map_in_arrow):
        assert deliver(batches_df, lambda name, body: None, out).count() == 100


def test_small_log_files_share_tasks_and_split_files_preserve_line_numbers(
    spark, tmp_path, set_conf
):
    files = {f"f{n}": [f"{n}a", "", f"{n}b"] for n in range(600)}
    files["long"] = [f"line {n}" for n in range(3000)]
    for name, lines in files.items():
        (tmp_path / f"{name}.jsonl").write_text("\n".join(lines))
    set_conf({"spark.sql.files.maxPartitionBytes": "8k"})
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        actual = rows(read_log_files(spark, str(tmp_path)))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert sorted(actual) == sorted(expected)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < len(files) / 2


def test_polling_shuffles_payloads_only_to_partition_by_date(spark, out, shuffles):
    store = EventStore(spark, out)
    payloads = [row[4] for row in make_large_messages()]

    def fetch(poll, cursor):
        page_payloads = (
            payloads + payloads[:3] if poll["start"] <= B.NOON <= poll["end"] else []
        )
        return f'{{"data":[{",".join(page_payloads)}],"has_more":false}}'

    assert shuffles(lambda: poll_events(store, [ACTIVITY_FEED], B.at(1), fetch)) < 1.5
    assert sorted(values(store.forwarded(), "raw")) == sorted(payloads)


def test_hourly_delivery_deduplicates_without_extra_payload_shuffle(
    spark, tmp_path, out, shuffles
):
    messages = make_large_messages()
    tables_dir = B.write_tables(
        tmp_path / "tables", bus_messages=messages + messages[-3:]
    )
    # Expect two shuffles: one to repartition this small table across cores, one to batch envelopes.
    assert shuffles(lambda: deliver_hourly_batches(spark, tables_dir, out=out)) < 2.5
    assert values(DeadLetterStore(spark, out).receipts(), "event_count") == [COUNT]


def test_restore_shuffles_non_duplicate_payloads_only_to_partition_by_date(
    spark, tmp_path, out, shuffles
):
    store = EventStore(spark, out)
    payloads = [row[4] for row in make_large_messages()]
    hour_dir = tmp_path / f"archive/{ACTIVITY_FEED}/audit/2026/04/10/12"
    hour_dir.mkdir(parents=True)
    later_sorting_duplicate = payloads[0].replace('"pad": "', '"pad": "z')
    (hour_dir / "part.jsonl").write_text(
        "\n".join([later_sorting_duplicate, *payloads, payloads[1]])
    )
    assert (
        shuffles(
            lambda: restore_feeds(store, str(tmp_path / "archive"), [ACTIVITY_FEED])
        )
        < 1.5
    )
    assert sorted(values(store.forwarded(), "raw")) == sorted(payloads)
