"""Tests for masking payloads before delivery. All card numbers, SSNs and keys are synthetic."""

import json
import re
from collections import Counter

from auditlake.analytics.content import REDACTION_PATTERNS
from auditlake.plans import polling
from auditlake.sinks.masking import mask_payloads
from auditlake.storage.event_store import EventStore
from auditlake.vocabulary import CHATS_FEED, CONTENT_FEEDS
from tests.building import events
from tests.comparing import assert_rows, rows, values


def masked(value, match_counts: Counter):
    if isinstance(value, dict):
        return {key: masked(item, match_counts) for key, item in value.items()}
    if isinstance(value, list):
        return [masked(item, match_counts) for item in value]
    for name, pattern in REDACTION_PATTERNS.items() if isinstance(value, str) else ():
        value, count = re.subn(pattern, f"[{name.upper()}]", value, flags=re.ASCII)
        match_counts[name] += count
    return value


def test_masking_matches_unescaped_strings_and_preserves_remaining_json(spark):
    nested_brackets = ("[" * 40, "]" * 40)
    long_text = "é " * 500_000
    cases = {
        r'"a\n123-45-6789 \u0041KIA1 \"ghp_x\""': r'"a\n[SSN] [SECRET] \"[SECRET]\""',
        '{"AKIA" : [1.0, null, "AKIA", {"x": "1111 2222-3333 4444"}]}': (
            '{"AKIA" : [1.0, null, "[SECRET]", {"x": "[CARD]"}]}'
        ),
        r'["\\n123-45-6789", "123-45", "-6789", "\u00e9", 1e3]': None,
        '"AKIA"'.join(nested_brackets): '"[SECRET]"'.join(nested_brackets),
        f'"{long_text}ghp_"': f'"{long_text}[SECRET]"',
        "null": None,
    }
    template = '{{"chat":{{"content":"AKIA"}},"message":{{"content":{0},"id":"AKIA","content":{0}}}}}'
    expected = {
        template.format(old): template.format(new or old) for old, new in cases.items()
    }
    expected |= {text: text for text in ('{"message":"AKIA"}', '{"message":{}}', "{}")}
    source_df = events(spark, *({"raw": raw} for raw in expected))
    actual = rows(
        mask_payloads(source_df, ["message", "content"]).orderBy("event_id"),
        "raw",
        "masked",
    )
    assert [raw for raw, _ in actual] == list(expected.values())
    assert dict(actual[0][1]) == {"card": 0, "ssn": 2, "secret": 4}


def test_masked_tick_forwards_same_events_and_stores_only_masked_payloads(
    spark, data_dir, out
):
    tick_options = {
        "sink": "messages",
        "feeds": CONTENT_FEEDS,
        "schedule": [polling.TICK_TIME],
    }
    polling.forward_ticks(spark, data_dir, out=f"{out}/plain", **tick_options)
    unmasked_df = EventStore(spark, f"{out}/plain/state/messages").forwarded()
    expected = []
    for vendor, *event_fields, raw in rows(
        unmasked_df, "vendor", "event_id", "event_time", "raw"
    ):
        payload, match_counts = json.loads(raw), Counter()
        record = payload["message" if vendor == CHATS_FEED else "record"]
        if "content" in record:
            record["content"] = masked(record["content"], match_counts)
        expected.append(
            (
                vendor,
                *event_fields,
                json.dumps(payload),
                *map(match_counts.__getitem__, REDACTION_PATTERNS),
            )
        )

    sent = rows(polling.forward_redacted_content(spark, data_dir, out=out))
    assert_rows(
        [(*row[:3], json.dumps(json.loads(row[3])), *row[4:]) for row in sent], expected
    )
    assert any(any(row[4:]) for row in sent)
    stored_payloads = values(
        EventStore(spark, f"{out}/state/messages").forwarded(), "raw"
    )
    assert stored_payloads == sorted(row[3] for row in sent)
    assert values(
        polling.forward_ticks(spark, data_dir, out=out, **tick_options), "forwarded"
    ) == [0, 0]
