"""Tests for report and detection edge cases that the sample data rarely covers."""

from decimal import Decimal

from auditlake.analytics import access, agents, content, health, identity, reports
from auditlake.functions.times import FIVE_MINUTES, HOUR
from auditlake.sources.agent_records import agent_records
from auditlake.vocabulary import AUDIT_FEED, CHATS_FEED
from tests.building import NOON, at, events, make_df, record
from tests.comparing import assert_rows, rows, values

FAILED_LOGIN = {"event_type": "sso_login_failed"}
API_ACCESS = {"event_type": "compliance_api_accessed"}


def test_lookback_is_inclusive_and_supports_ingest_time(spark):
    times = [at(days=-7, microseconds=-1), at(days=-7), NOON, at(microseconds=1)]
    events_df = events(
        spark, *({"event_time": time, "ingest_time": at(-90)} for time in times)
    )
    assert rows(reports.volume_by_vendor(events_df, NOON), "hour", "event_count") == [
        (NOON, 1),
        (at(days=-7), 1),
    ]
    by_ingest_time = reports.volume_by_vendor(events_df, NOON, time="ingest_time")
    assert rows(by_ingest_time, "hour", "event_count") == [(at(-120), 4)]


def test_limit_breaks_ties_by_group_key_with_nulls_last(spark):
    emails = ["z", "z", None, "b", "a"]
    events_df = events(
        spark,
        *(
            FAILED_LOGIN | {"login_email": email, "user_email": "owner"}
            for email in emails
        )
    )
    report = reports.failed_auth(events_df, NOON, limit=3)
    assert rows(report, "user_email", "failure_count", "distinct_ips") == [
        ("z", 2, 0),
        ("a", 1, 0),
        ("b", 1, 0),
    ]


def test_sliding_window_emits_one_row_for_burst_missed_by_tumbling_windows(spark):
    seconds = [50, 100, 200, 250, 310, 320, 340, *range(1000, 1006)]
    events_df = events(
        spark,
        *(FAILED_LOGIN | {"event_time": at(seconds=second)} for second in seconds)
    )
    assert values(access.failed_login_bursts(events_df), "bin_start") == [at(15)]
    assert_rows(
        access.detect_failed_login_bursts(events_df).select(
            "first_alert", "last_alert", "peak_failures"
        ),
        [
            (at(seconds=320), at(seconds=340), 7),
            (at(seconds=1005), at(seconds=1005), 6),
        ],
    )


def test_ip_is_new_unless_used_by_same_key_within_history_window(spark):
    api_calls = [
        ("k", "known", -37),
        ("k", "forgotten", -38),
        ("other", "borrowed", -20),
        ("k", "edge", -7),
    ]
    api_calls += [("k", address, 0) for address in ("known", "forgotten", "borrowed")]
    specs = (
        API_ACCESS | {"actor_api_key_id": k, "source_ip": a, "event_time": at(days=d)}
        for k, a, d in api_calls
    )
    assert values(access.new_ips_per_key(events(spark, *specs), NOON), "source_ip") == [
        "borrowed",
        "edge",
        "forgotten",
    ]


def test_allowed_networks_include_their_first_and_last_address(spark):
    addresses = [
        "192.0.2.0",
        "192.000.002.063",
        "192.0.2.64",
        "192.0.2.1\n",
        "::1",
        None,
    ]
    events_df = events(
        spark, *(API_ACCESS | {"source_ip": address} for address in addresses)
    )
    flagged = access.find_unexpected_api_access(events_df, ["192.0.2.0/26"])
    assert_rows(
        flagged.select("source_ip", "unexpected_agent"),
        [(a, False) for a in addresses[2:]],
    )


def test_redaction_applies_rules_in_order_at_ascii_word_boundaries(spark):
    # The numbers and keys are fake test values.
    text = "é1111 2222-3333 4444 x1111 2222 3333 4444_ 123-45-6789 AKIA123-45-6789 aghp_x1 akia"
    redacted = content.redact(
        events(spark, {"vendor": CHATS_FEED, "content_text": text}, {})
    )
    expected_text = (
        "é[CARD] x1111 2222 3333 4444_ [SSN] [SECRET]-45-6789 a[SECRET] akia"
    )
    actual = rows(redacted, "redacted_text", "card_hits", "ssn_hits", "secret_hits")
    assert actual == [(expected_text, 1, 1, 2)]


def test_rollup_ignores_invalid_numeric_strings(spark):
    amounts = [
        "0.0000005",
        "-2",
        "1.5",
        "1e3",
        "NaN",
        " 1",
        "1.",
        "1234567890123",
        None,
    ]
    records = [
        record(n, None, prompt_id="p", cost_usd=a, tokens_input=a)
        for n, a in enumerate(amounts)
    ]
    rollup = agents.aggregate_by_prompt(
        agent_records(make_df(spark, "agent_events", records))
    )
    assert rows(rollup) == [("p", 9, 0, 0, -2, 0, Decimal("-0.499999"), None, None)]


def test_feed_gap_must_strictly_exceed_threshold(spark):
    times = [
        at(hours=-30),
        at(hours=-24),
        at(hours=-18, microseconds=1),
        at(hours=-13),
        at(hours=1),
    ]
    gaps = health.feed_silence(
        events(spark, *({"event_time": time} for time in times)), NOON
    )
    assert_rows(
        gaps.drop("vendor"), [(times[1], times[2], False), (times[3], NOON, True)]
    )


def test_stale_periods_match_brute_force(spark):
    success_minutes = {
        "quiet": [],
        "early": [-200, -7],
        "gappy": [0, 34.9, 70, 105, 119.9],
        "late": [125],
    }
    runs = [
        (name, at(m), "success")
        for name, times in success_minutes.items()
        for m in times
    ]
    runs += [
        (name, at(50), status) for name in success_minutes for status in ("error", None)
    ]
    runs_df = make_df(
        spark,
        "poll_runs",
        [(n, r[0], AUDIT_FEED, r[1], 1, r[2], None) for n, r in enumerate(runs)],
    )
    expected = [
        (
            name,
            AUDIT_FEED,
            at(period),
            max((at(m) for m in times if m < period), default=None),
        )
        for name, times in success_minutes.items()
        for period in range(25, 120, 5)
        if not any(period - 25 <= m < period + 5 for m in times)
    ]
    assert_rows(health.detect_stale_feeds(runs_df, NOON, NOON + 2 * HOUR), expected)


def test_future_dated_event_does_not_make_other_events_late(spark):
    arrivals = {
        "future": (900, 0),
        "mark": (-1, 0),
        "same_tick": (-60, 4),
        "edge": (-6, 5),
        "late": (-6.1, 5),
    }
    specs = (
        {"event_id": n, "event_time": at(t), "ingest_time": at(i)}
        for n, (t, i) in arrivals.items()
    )
    late_df = health.find_late_events(events(spark, *specs), FIVE_MINUTES)
    assert rows(late_df, "event_id", "watermark") == [("late", at(-1))]


def test_user_timeline_matches_email_case_insensitively(spark):
    emails = ["ÉVA@example.com", "éva@example.com", " éva@example.com", None]
    events_df = events(
        spark,
        *({"user_email": email, "event_time": at(-n)} for n, email in enumerate(emails))
    )
    timeline = identity.user_timeline(events_df, "Éva@Example.com")
    assert_rows(timeline.select("position", "event_id"), [(1, "e001"), (2, "e000")])
