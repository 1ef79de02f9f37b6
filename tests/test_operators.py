"""Compare generic operators with brute-force results, using small ranges so keys span many of them."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from auditlake.functions.times import HOUR
from auditlake.operators import dedupe, geo, graph, joins, ordered, rolling
from auditlake.storage.folders import materialize
from tests.building import at, events, make_df
from tests.comparing import assert_rows, rows, values


@pytest.fixture
def many_partitions(set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_skewed_rows(num_rows: int, seed: int) -> list[tuple]:
    """Generate (key, time, id, value) rows with about half on one hot key and many tied timestamps."""
    rng = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b", "c", "", None]
    return [
        (rng.choice(keys), at(5 * rng.randrange(120)), n, rng.randrange(9))
        for n in range(num_rows)
    ]


def make_skewed_df(spark, data):
    return make_df(
        spark, "key string, event_time timestamp, id bigint, value bigint", data
    )


def test_later_duplicate_does_not_replace_filtered_out_first_copy(spark):
    events_df = events(
        spark,
        {"event_id": "changed", "ingest_time": at(2), "event_type": "wanted"},
        {"event_id": "changed", "ingest_time": at(1), "event_type": "other"},
        {"event_id": "tied", "sequence": "b", "event_type": "other"},
        {"event_id": "tied", "sequence": "a", "event_type": "wanted"},
        {"event_id": "changed", "vendor": "openai", "event_type": "wanted"},
        {"event_id": "untyped"},
    )
    deduplicated_df = dedupe.first_copies(events_df, F.col("event_type") == "wanted")
    assert_rows(
        deduplicated_df.select("vendor", "event_id"),
        [("anthropic", "tied"), ("openai", "changed")],
    )


def test_ledger_deduplication_is_scoped_per_feed(spark):
    incoming_df = events(
        spark,
        {"event_id": "x"},
        {"event_id": "x", "vendor": "openai"},
        {"event_id": "y"},
        {"event_id": "z"},
    )
    ledger_df = events(
        spark,
        {"event_id": "x", "ingest_time": at(-1)},
        {"event_id": "y", "ingest_time": at(1)},
        {"event_id": "z", "ingest_time": None, "sequence": None},
    )
    assert rows(dedupe.drop_seen(incoming_df, ledger_df), "vendor", "event_id") == [
        ("openai", "x")
    ]
    assert values(dedupe.drop_preceded(incoming_df, ledger_df), "event_id") == [
        "x",
        "y",
    ]


def test_row_number_and_lag_span_range_boundaries(spark, many_partitions):
    data = make_skewed_rows(400, seed=1)
    expected = []
    for _, group in groupby(
        sorted(data, key=lambda r: (repr(r[0]), r[1], r[2])), lambda r: r[0]
    ):
        ids = [row[2] for row in group]
        expected += zip(ids, range(1, len(ids) + 1), [None, *ids], strict=False)
    order_cols = ["event_time", "id"]
    numbered_df = ordered.with_position(
        make_skewed_df(spark, data), ["key"], order_cols
    )
    lagged_df = ordered.with_previous_row(numbered_df, ["key"], order_cols, [])
    assert_rows(
        lagged_df.select("id", "position", F.col("previous.id").alias("before")),
        expected,
    )


def test_rolling_counts_use_inclusive_window_bounds(spark, many_partitions):
    data = make_skewed_rows(300, seed=2)
    windows = {
        (key, time): [r[3] for r in data if r[0] == key and time - HOUR <= r[1] <= time]
        for key, time, _, _ in data
    }
    source_df = make_skewed_df(spark, data)
    counts_df = rolling.rolling_count(source_df, ["key"], HOUR)
    assert_rows(
        counts_df, [(*window_key, len(vals)) for window_key, vals in windows.items()]
    )
    distinct_counts_df = rolling.rolling_distinct(source_df, ["key"], "value", HOUR)
    assert_rows(
        distinct_counts_df,
        [(*window_key, len(set(vals))) for window_key, vals in windows.items()],
    )


@pytest.mark.parametrize("minutes", [0, 10])
def test_interval_and_next_row_joins(spark, many_partitions, minutes):
    calls = make_skewed_rows(150, seed=3)
    actions = make_skewed_rows(150, seed=4)
    tolerance = timedelta(minutes=minutes)
    matches_by_call = {
        call[2]: sorted(
            a[1:3]
            for a in actions
            if a[0] == call[0] and call[1] <= a[1] <= call[1] + tolerance
        )
        for call in calls
        if call[0] is not None
    }
    left_df = make_skewed_df(spark, calls).toDF("key", "call_time", "call", "cost")
    right_df = make_skewed_df(spark, actions)

    pairs_df = joins.interval_join(
        left_df, right_df, ["key"], "call_time", "event_time", tolerance
    )
    assert_rows(
        pairs_df.select("call", "id"),
        [(c, a) for c, matches in matches_by_call.items() for _, a in matches],
    )
    first_match_df = joins.next_row_join(
        left_df,
        right_df,
        ["key"],
        ("call_time", "call"),
        ("event_time", "id"),
        tolerance,
    )
    assert_rows(
        first_match_df.select("call", "id"),
        [(c, matches[0][1]) for c, matches in matches_by_call.items() if matches],
    )


def test_overlapping_ip_ranges_resolve_to_lowest_range_id(spark):
    rng = random.Random(5)
    starts = [rng.randrange(-500, 60_000) for _ in range(60)]
    ranges = [
        (n, start, start + rng.choice([-3, 0, 40, 900, 9000]))
        for n, start in enumerate(starts)
    ]
    ranges += [(60, 2**32 - 2, 2**40), (61, 2**33, 2**34)]
    boundary_ips = {
        bound + offset for row in ranges for bound in row[1:] for offset in (-1, 0, 1)
    }
    expected = [
        (
            ".".join(map(str, n.to_bytes(4))),
            min((i for i, a, b in ranges if a <= n <= b), default=None),
        )
        for n in boundary_ips
        if 0 <= n < 2**32
    ]
    expected += [
        (invalid_ip, None)
        for invalid_ip in (
            None,
            "",
            "::1",
            "0.0.1.256",
            "0.0.1",
            "0.0.1.0001",
            " 0.0.1.1",
        )
    ]
    addresses_df = make_df(spark, "source_ip string", [row[:1] for row in expected])
    ranges_df = make_df(
        spark, "range_id bigint, first_ip bigint, last_ip bigint", ranges
    )
    assert_rows(geo.with_location(addresses_df, ranges_df), expected)


def test_connected_components_handles_chains_stars_and_isolated_nodes(
    spark, many_partitions
):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(300)]
    star = [("hub", f"s{n}") for n in range(200)]
    edges = [
        *chain,
        *star,
        ("alone", "alone"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("x", "y"),
    ]
    random.Random(6).shuffle(edges)
    labels = rows(
        graph.connected_components(
            make_df(spark, "a string, b string", edges).repartition(8)
        )
    )
    components = {
        frozenset(n for n, label in labels if label == component_id)
        for _, component_id in labels
    }
    expected = [set().union(*chain), set().union(*star), {"alone"}, set("xyz")]
    assert components == set(map(frozenset, expected)) and len(labels) == sum(
        map(len, expected)
    )


def test_trace_roots_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(n, n - 1) for n in range(70)]
    cycles = [(100, 101), (101, 102), (102, 100), (103, 102), (104, 104)]
    nodes_df = make_df(
        spark, "node bigint, parent bigint", [*chain, *cycles, (200, None)]
    )
    assert_rows(
        graph.trace_roots(nodes_df), [*((n, 0, n) for n in range(70)), (200, 200, 0)]
    )


def test_lookup_join_splits_skewed_partition_against_aggregated_table(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 > 0, 0, id) AS key"
    )
    joined_df = joins.lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("batch_size", "kept"), [(0, 0), (10, 10), (500, 20_000)])
def test_history_is_prefiltered_only_when_keys_fit_broadcast_limit(
    spark, batch_size, kept
):
    history_df = materialize(spark.range(20_000).selectExpr("string(id) AS key"))
    batch_df = spark.range(batch_size).selectExpr("string(id) AS key")
    assert (
        joins.prefilter_history(history_df, batch_df, ["key"], max_bytes=5000).count()
        == kept
    )
