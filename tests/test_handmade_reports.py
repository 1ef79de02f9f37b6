"""End-to-end job tests on small synthetic datasets with manually computed expected results."""

import pytest

from auditlake.cli import discover_jobs
from auditlake.vocabulary import ACTIVITY_FEED, AUDIT_FEED, CHATS_FEED
from tests.building import (
    NOON,
    activity,
    as_json,
    at,
    audit,
    message,
    record,
    write_tables,
)
from tests.comparing import assert_rows, rows, values


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, *payloads: tuple[str, dict], options=None, **tables):
        messages = [
            message(n, vendor, at(n), data) for n, (vendor, data) in enumerate(payloads)
        ]
        input_dir = write_tables(tmp_path, **{"bus_messages": messages} | tables)
        return discover_jobs()[name](spark, input_dir, **options or {})

    return run_job


def seen(event_id, email, ip_address=None, time=NOON, **fields) -> tuple[str, dict]:
    actor = {
        "email_address": email,
        "ip_address": ip_address,
        "api_key_id": fields.pop("key", None),
    }
    return ACTIVITY_FEED, activity(event_id, time, actor=actor, **fields)


def make_actor_event(
    kind: str, event_id, email, ip_address=None, **fields
) -> tuple[str, dict]:
    actor = {kind: {"user": {"email": email}, "ip_address": ip_address}}
    return AUDIT_FEED, audit(event_id, NOON, actor=actor, **fields)


def test_api_key_lifecycle_extracts_audit_key_id_only_for_creation_events(run):
    report = run(
        "api_key_lifecycle",
        make_actor_event(
            "session",
            "made",
            "ann",
            type="api_key.created",
            **{"api_key.created": {"id": "k1"}},
        ),
        make_actor_event(
            "api_key",
            "gone",
            "bob",
            type="api_key.deleted",
            **{"api_key.deleted": {"id": "k1"}},
        ),
        seen(
            "edge",
            "cy",
            time=at(days=-30),
            type="scoped_api_key_deleted",
            api_key_id="k2",
        ),
        seen("old", "cy", time=at(days=-30, seconds=-1), type="api_key_created"),
        seen("foreign type", "cy", type="api_key.created"),
        options={"as_of": NOON},
    )
    assert_rows(
        report.select("event_id", "actor_type", "actor_email", "subject_api_key_id"),
        [
            ("made", "session", "ann", "k1"),
            ("gone", "api_key", "bob", None),
            ("edge", None, "cy", "k2"),
        ],
    )


def test_self_audit_counts_null_keys_as_requests_but_not_distinct_keys(run):
    requests = [
        ("b", "1", 0),
        ("a", "1", 59),
        ("a", "01", 5),
        (None, None, 9),
        (None, None, 60),
    ]
    access_events = (
        seen(
            f"e{n}",
            None,
            ip_address,
            at(minutes),
            type="compliance_api_accessed",
            key=key,
        )
        for n, (key, ip_address, minutes) in enumerate(requests)
    )
    report = run("compliance_self_audit", *access_events, options={"as_of": at(60)})
    assert rows(report) == [(at(60), 1, 0, 0, []), (NOON, 4, 2, 2, ["a", "b"])]


def test_ip_distribution_groups_by_exact_email_across_feeds_and_excludes_api_keys(run):
    report = run(
        "actor_ip_distribution",
        seen("1", "ann", "9.9.9.9", at(-5)),
        make_actor_event("session", "2", "ann", ""),
        make_actor_event("api_key", "3", "ann", "8.8.8.8"),
        seen("4", "Ann", "7.7.7.7"),
        *(seen(f"b{n}", "bob", ip) for n, ip in enumerate(["10.0.0.1", "2.0.0.1"] * 2)),
        options={"as_of": NOON},
    )
    assert rows(report) == [
        ("bob", 2, 4, NOON, NOON, ["10.0.0.1", "2.0.0.1"]),
        ("ann", 2, 2, at(-5), NOON, ["", "9.9.9.9"]),
    ]


def test_cohorts_ignore_email_case_but_not_whitespace(run):
    user_events = [
        seen("1", "ÉVA@x"),
        make_actor_event("api_key", "2", "éva@x"),
        make_actor_event("session", "3", " éva@x"),
    ]
    report = run(
        "cross_vendor_cohorts", *user_events, seen("4", None), options={"as_of": NOON}
    )
    assert rows(report) == [("both", "éva@x"), ("openai_only", " éva@x")]


def test_dlp_matches_card_numbers_only_within_a_single_prompt_block(run):
    def make_chat_message(event_id, role, *blocks):
        content = [{"text": block} for block in blocks]
        return CHATS_FEED, {
            "message": activity(event_id, NOON, role=role, content=content)
        }

    report = run(
        "dlp_card_numbers",
        make_chat_message(
            "twice", "user", "1111-2222 3333-4444", "and 1111 2222 3333 4444."
        ),
        make_chat_message("split", "user", "1111 2222", "3333 4444"),
        make_chat_message("glued", "user", "_1111 2222 3333 4444"),
        make_chat_message("answer", "assistant", "1111 2222 3333 4444"),
        make_chat_message("answer", "user", "a later copy with 1111 2222 3333 4444"),
    )
    assert values(report, "event_id") == ["twice"]


def test_dlp_matches_literal_secret_markers_only_in_body(run):
    bodies = ["xAKIA", "ghp_", "akia", "ghpx", None]
    records = [record(n, None, body, note="AKIA") for n, body in enumerate(bodies)]
    report = run("dlp_secrets", agent_events=records)
    assert_rows(report, [(0, None, None, "xAKIA"), (1, None, None, "ghp_")])


def test_login_rate_drop_requires_three_hours_strictly_below_half_of_baseline(run):
    hourly_counts = [2] * 24 + [1, 0, 0, 0, 2]
    logins = (
        (AUDIT_FEED, audit(f"{hour}-{n}", at(hours=hour), type="login.succeeded"))
        for hour, count in enumerate(hourly_counts)
        for n in range(count)
    )
    report = run(
        "login_rate_drop", *logins, options={"start": NOON, "end": at(hours=29)}
    )
    assert_rows(report, [(at(hours=27), 0, 43 / 24)])


RUNS = [
    *[(1, "eu", AUDIT_FEED, NOON, 360_000, "timeout", None)] * 2,
    (2, "eu", AUDIT_FEED, at(4.99), 300_000, None, None),
    (3, "eu", AUDIT_FEED, at(5), None, "success", None),
    (4, "us", AUDIT_FEED, at(5), 60_000, "Success", None),
]


def test_error_alarm_counts_wrong_case_status_as_failure_but_not_null(run):
    expected = [("eu", AUDIT_FEED, NOON, 1, 2), ("us", AUDIT_FEED, at(5), 1, 1)]
    assert_rows(run("error_alarm", poll_runs=RUNS), expected)


def test_poll_load_counts_overrun_only_when_duration_exceeds_interval(run):
    expected = [
        ("eu", AUDIT_FEED, NOON, 3, 1, 360_000, 11 / 60),
        ("us", AUDIT_FEED, NOON, 1, 0, 60_000, 1 / 60),
    ]
    assert_rows(run("poll_load", poll_runs=RUNS), expected)


def test_dead_letter_alarm_fires_for_any_positive_sample_in_window(run):
    depths = [(0, 0), (1, 3), (2, None), (5, 0), (10, None), (15, -1)]
    samples = [("eu", AUDIT_FEED, at(minutes), depth) for minutes, depth in depths]
    assert rows(run("dead_letter_alarm", queue_depths=samples)) == [
        ("eu", AUDIT_FEED, NOON, 3)
    ]


def test_token_usage_deduplicates_repeated_exports(run):
    def make_metric(name, metric_type, value, **attributes):
        entries = [
            {"key": key, "value": {"stringValue": text}}
            for key, text in attributes.items()
        ]
        point = {
            "timeUnixNano": f"{int(NOON.timestamp())}000000000",
            "attributes": entries,
        }
        return {"name": name, metric_type: {"dataPoints": [point | value]}}

    upper = {"user.email": "A"}
    lower = {"user.email": "a"}
    metrics = [
        make_metric(
            "token.usage", "sum", {"asInt": "7"}, model="m", type="input", **upper
        ),
        make_metric(
            "token.usage", "sum", {"asInt": 2}, model="m", type="Output", **lower
        ),
        make_metric("token.usage", "gauge", {"asInt": 9}, model="m", type="input"),
        make_metric("cost.usage", "sum", {"asDouble": 0.25}),
    ]
    body = as_json({"resourceMetrics": [{"scopeMetrics": [{"metrics": metrics}]}]})
    exports = [(export_id, NOON, "/v1/metrics", body) for export_id in (1, 2)]
    report = run("token_usage_by_model", otlp_exports=exports)
    assert_rows(
        report, [(NOON, "m", 7.0, 0.0, 0.0, 1), (NOON, None, 0.0, 0.0, 0.25, 0)]
    )


def test_volume_by_arrival_includes_redelivered_and_malformed_messages(run):
    duplicate = message(1, ACTIVITY_FEED, NOON, activity("a", at(days=-99)))
    messages = [
        duplicate,
        duplicate,
        message(2, ACTIVITY_FEED, at(1), "cut {"),
        message(3, AUDIT_FEED, at(61), None),
    ]
    report = run("volume_by_arrival", bus_messages=messages, options={"as_of": at(60)})
    assert rows(report) == [(ACTIVITY_FEED, NOON, 3)]


def test_persisted_sketches_and_models_are_reused(run, out):
    def make_user_event(user_id):
        return ACTIVITY_FEED, activity(user_id, NOON, actor={"user_id": user_id})

    run(
        "approx_active_users",
        make_user_event("ann"),
        make_user_event("bob"),
        options={"out": out},
    )
    second_report = run(
        "approx_active_users",
        make_user_event("bob"),
        make_user_event("cy"),
        options={"out": out},
    )
    assert values(second_report, "daily_users") == [3]

    options = {"start": at(days=-7), "trained_until": at(days=1), "out": out}
    forecast = rows(run("volume_forecast", make_user_event("ann"), options=options))
    assert_rows(run("volume_forecast", options=options), forecast)


def make_event_per_type() -> list[tuple[str, dict]]:
    """Return one event per type, newest first and one minute apart, using the type as its ID."""
    vendor_by_type = {
        "admin_api_key_created": ACTIVITY_FEED,
        "api_key_created": ACTIVITY_FEED,
        "api_key.created": AUDIT_FEED,
        "sso_login_failed": ACTIVITY_FEED,
        "ip_allowlist.updated": AUDIT_FEED,
        "SSO_enabled": ACTIVITY_FEED,
        "org_compliance_api_settings_updated": ACTIVITY_FEED,
        "audit_log_export_started": AUDIT_FEED,
        "project.user.added": AUDIT_FEED,
        "user.added": ACTIVITY_FEED,
    }
    return [
        (
            vendor,
            (activity if vendor == ACTIVITY_FEED else audit)(
                event_type, at(-age), type=event_type
            ),
        )
        for age, (event_type, vendor) in enumerate(vendor_by_type.items())
    ]


def test_listings_filter_by_event_type_and_sort_newest_first(run):
    def get_event_ids(job_name, *extra_events, **kwargs):
        return [
            row[0]
            for row in rows(
                run(job_name, *make_event_per_type(), *extra_events, **kwargs),
                "event_id",
            )
        ]

    boundary_events = [
        seen(
            event_id,
            "ann",
            time=at(days=-1, seconds=-age),
            type="platform_api_key_created",
        )
        for age, event_id in enumerate(["edge", "too old"])
    ]
    creation_ids = get_event_ids(
        "api_keys_created", *boundary_events, options={"as_of": NOON}
    )
    assert creation_ids == ["admin_api_key_created", "api_key.created", "edge"]
    assert get_event_ids("sso_allowlist_changes") == [
        "sso_login_failed",
        "ip_allowlist.updated",
    ]
    assert get_event_ids("compliance_setting_changes") == [
        "org_compliance_api_settings_updated"
    ]


def test_event_can_match_multiple_topics(run):
    assert_rows(
        run("events_by_topic", *make_event_per_type()).select("event_id", "topic"),
        [
            ("admin_api_key_created", "key_creation"),
            ("admin_api_key_created", "compliance_access"),
            ("api_key.created", "key_creation"),
            ("sso_login_failed", "logins"),
            ("org_compliance_api_settings_updated", "compliance_access"),
        ],
    )


def test_admin_actions_match_type_substrings_only_in_audit_feed(run):
    report = run(
        "admin_actions_daily", *make_event_per_type() * 2, options={"as_of": NOON}
    )
    event_types = "api_key.created", "project.user.added"
    assert_rows(report, [(NOON.date(), event_type, 1) for event_type in event_types])


def test_latest_events_breaks_ties_by_event_id(run):
    report = run(
        "latest_events",
        *make_event_per_type(),
        seen("a tie", "ann"),
        options={"limit": 2},
    )
    expected = [
        (ACTIVITY_FEED, 1, "a tie"),
        (ACTIVITY_FEED, 2, "admin_api_key_created"),
    ]
    expected += [
        (AUDIT_FEED, 1, "api_key.created"),
        (AUDIT_FEED, 2, "ip_allowlist.updated"),
    ]
    assert_rows(report.select("vendor", "position", "event_id"), expected)


def test_ips_per_key_counts_null_ips_as_requests_but_not_distinct_ips(run):
    requests = [
        ("k", "192.0.2.1"),
        ("k", "192.0.2.1"),
        ("k", "192.0.2.2"),
        ("k", None),
        (None, None),
    ]
    access_events = (
        seen(f"e{n}", None, ip_address, key=key, type="compliance_api_accessed")
        for n, (key, ip_address) in enumerate(requests)
    )
    report = run(
        "ips_per_key", *access_events, seen("other", None, "192.0.2.3", key="k")
    )
    assert_rows(report, [("k", 2, 4), (None, 0, 1)])


def test_login_failures_aggregate_across_feeds_and_are_not_attributed_to_key_owners(
    run,
):
    failures = [
        seen(f"{user}{n}", user, "192.0.2.1", at(-n), type="sso_login_failed")
        for user in ("ann", "bob")
        for n in range(5)
    ]
    failures.append(
        make_actor_event("session", "x", "ann", "192.0.2.2", type="login.failed")
    )
    failures.append(make_actor_event("api_key", "y", "bob", type="login.failed"))
    assert rows(run("failing_users", *failures, options={"as_of": NOON})) == [
        ("ann", 6, 2)
    ]
    trend = run("failure_trend", *failures, options={"as_of": NOON})
    expected_sso_rows = [
        (at(-60), "sso_login_failed", 8),
        (NOON, "sso_login_failed", 2),
    ]
    assert_rows(trend, [*expected_sso_rows, (NOON, "login.failed", 2)])


def test_user_tool_calls_filters_by_exact_email(run):
    base_call = {"event_name": "tool_call", "tool_name": "shell", "user_email": "ann"}
    overrides = [
        {"tool_outcome": "failure"},
        {"user_email": "Ann"},
        {"event_name": "prompt"},
    ]
    records = [
        record(n, NOON, **base_call | override) for n, override in enumerate(overrides)
    ]
    calls = run("user_tool_calls", agent_events=records, options={"email": "ann"})
    assert rows(calls) == [(0, NOON, "shell", None, "failure")]


def test_tool_usage_counts_calls_and_decisions_separately_and_users_across_both(run):
    event_specs = [
        (
            "tool_call",
            "Ann",
            {"duration_ms": "10", "tool_outcome": "failure", "decision": "auto"},
        ),
        ("tool_call", "ann", {"duration_ms": "20.5"}),
        ("tool_call", None, {"duration_ms": "1e9"}),
        ("tool_decision", "bob", {"decision": "rejected", "duration_ms": "99"}),
        ("tool_decision", "bob", {"decision": "Approved"}),
        ("prompt", "cy", {}),
    ]
    records = [
        record(
            n,
            NOON,
            event_name=event_name,
            user_email=email,
            tool_name="shell",
            **attributes,
        )
        for n, (event_name, email, attributes) in enumerate(event_specs)
    ]
    usage = run("tool_usage_and_approvals", agent_events=records)
    assert rows(usage) == [(None, NOON.date(), "shell", 3, 1, 0, 1, 0, 2, 15.25, 20.5)]


def test_impossible_travel_flags_only_moves_above_speed_threshold(run):
    ip_ranges = [(1, 1, 1, "here", None, 0.0, 0.0), (2, 2, 2, "there", None, 0.0, 90.0)]
    event_specs = {
        "start": (1, 0),
        "unlocated": (3, 1),
        "too fast": (2, 11),
        "in time": (1, 23),
    }
    user_events = (
        seen(event_id, "ann", f"0.0.0.{ip}", at(hours=hour))
        for event_id, (ip, hour) in event_specs.items()
    )
    (flagged_row,) = rows(
        run("impossible_travel", *user_events, ip_ranges=ip_ranges),
        "event_id",
        "distance_km",
    )
    assert flagged_row == ("too fast", pytest.approx(10_007.5, abs=1))


def test_duplicate_deliveries_distinguishes_redelivery_resend_and_payload_change(run):
    first = message(1, ACTIVITY_FEED, at(1), activity("a", NOON))
    messages = [first, first, message(2, ACTIVITY_FEED, at(2), activity("a", NOON))]
    messages.append(
        message(3, ACTIVITY_FEED, at(3), activity("a", NOON, type="changed"))
    )
    messages.append(message(4, AUDIT_FEED, at(4), audit("a", NOON)))
    report = run("duplicate_deliveries", bus_messages=messages)
    assert rows(report) == [(ACTIVITY_FEED, "a", 4, 3, 2, at(1), at(3))]


def test_poller_silence_ignores_requests_from_other_keys(run):
    requests = (
        seen(
            f"e{minute}", None, time=at(minute), key=key, type="compliance_api_accessed"
        )
        for minute, key in {0: "own", 60: "own", 90: "other", 121: "own"}.items()
    )
    gaps = run(
        "poller_silence", *requests, options={"own_key": "own", "as_of": at(200)}
    )
    expected = [(at(60), at(121), False), (at(121), at(200), True)]
    assert_rows(gaps.select("gap_start", "gap_end", "still_open"), expected)
