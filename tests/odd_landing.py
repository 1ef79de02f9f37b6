"""Synthetic landing tables in which every row is deliberately unusual, malformed or duplicated."""

import json

from auditlake.vocabulary import ACTIVITY_FEED, AUDIT_FEED, CHATS_FEED, LOGS_FEED
from tests.building import activity, at, audit, page, transcript

_TIME = '"created_at":"2026-04-10T11:00:00Z"'
_DEEPLY_NESTED = json.loads("[" * 40 + '"bottom"' + "]" * 40)

_ACTIVITY_BODIES = [
    [
        activity("a1", at(-30), type="first", extra={"kept": [1, None, "é😀"]}),
        None,
        7,
        "text",
        [1],
    ],
    [activity("a1", at(-20), type="changed"), activity("", at(-5)), {"id": "no_time"}],
    [
        json.dumps(activity("double_encoded", at(-5))),
        activity(17, at(-5), type=3, actor="nobody"),
    ],
    [
        activity({"id": 1}, at(-5)),
        activity(True, at(-5), type={"nested": 1}, Type="upper"),
    ],
    [
        activity("shallow", at(-4)),
        activity("deep", at(-4), nest=_DEEPLY_NESTED),
        activity("after", at(-4)),
    ],
    {"nest": _DEEPLY_NESTED, "data": [activity("behind_deep", at(-4))]},
    {"meta": {"data": [activity("decoy", at(-4))]}, "note": '"data":[{', "data": []},
    f'\n {{ "d\\u0061ta" : [\n {{ "id" : 1.50 ,\r\n {_TIME} }} ,\t'
    f'{{"id":"]}}\\",[", {_TIME}}} ] }} ',
    f'{{"data":[{{"id":"old","id":"new",{_TIME},"type":"{{braces}}"}}]}}',
    f'{{"data":[{{"id":"junk",{_TIME}}}]}} trailing',
    f'{{"data":[{{"id":"closed_twice",{_TIME}}}]}}]}}',
    f'{{"data":[{{"id":"cut",{_TIME}}},',
    f'{{"data":[{{"id":"nan",{_TIME},"score":NaN}}]}}',
    "{'data': []}",
    '{"data": {"id": "not_a_list"}}',
    "[]",
    "null",
    "",
    None,
]

_AUDIT_ELEMENTS = [
    audit(
        "a1", at(-30), type="same id, other feed", **{"api_key.created": {"id": "key"}}
    ),
    {"id": "fraction", "effective_at": at(-10).timestamp() + 0.75},
    {"id": "quoted", "effective_at": str(int(at(-10).timestamp()))},
    {"id": "as_text", "effective_at": at(-10).isoformat()},
    {"id": "boolean", "effective_at": True},
    {"id": "epoch", "effective_at": 0},
    {"id": "before_epoch", "effective_at": -1.5},
    {"id": "far", "effective_at": 1e15},
]

_MESSAGE = {"id": "m1", "role": "user", "created_at": "2025-11-02T08:00:00+05:30"}

_LINES = [
    '{"id":"r1","conversation_id":"c","timestamp":"2026-04-10T11:00:00.123456789Z","model":7}',
    '{"id":"","event_id":0,"message_id":"r2","conversation_id":"c","created_at":0,"timestamp":5.9}',
    '{"id":"0","created_at":"","effective_at":1775818800}',
    '{"id":0.0,"event_id":[],"message_id":{},"b":1.0,'
    '"a":"é😀\\u007f/","c":[1e-7,{"z":null,"y":1E3}]}',
    ' { "a" : "\\u00e9😀\\u007f\\/", "c":[0.0000001,{"y":1000.0,"z":null}], "b":1.00,\r'
    ' "message_id":{},"event_id":[],"id":0.0}\r',
    '{"id":{"nested":1},"event_id":"shadowed"}',
    '{"id":12345678901234567890123,"role":"' + "😀" * 40 + '","user_id":""}',
    '{"id":"pending","timestamp":"pending","event_time":5}',
    '{"id":"digits","timestamp":"1775818800"}',
    '{"id":"zero_text","timestamp":"0"}',
    '{"id":"true_time","timestamp":true}',
    '{"id":"two"},{"id":"records"}',
    '{"id":"spliced"},"extra":1',
    "{}",
    "42",
    "",
    " \t\r",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    chat_listings = [
        {"id": chat_id, "updated_at": at(-1).isoformat()}
        for chat_id in ("c1", "c1", "c2", "c3", 4)
    ]
    log_files = [
        {"id": "f1", "event_type": "conversations", "end_time": at(-1).isoformat()},
        {"id": "f1", "event_type": "second entry"},
        {"id": 'f"2', "end_time": "", "last_end_time": at(-2).isoformat()},
        {"id": "f3", "event_type": 9},
        {"id": "f4", "end_time": "soon"},
        {"id": "too_old", "end_time": at(days=-2).isoformat()},
        {"id": ""},
        None,
    ]
    lines = [
        (file_id, n, line)
        for file_id in ("f1", 'f"2')
        for n, line in enumerate(_LINES, 1)
    ]
    lines += [
        (file_id, 1, '{"note":"no id, no time"}')
        for file_id in ("f3", "f4", "too_old", "unlisted", "")
    ]
    return {
        "api_pages": [
            *(
                page(n - 3, ACTIVITY_FEED, at(0), body)
                for n, body in enumerate(_ACTIVITY_BODIES)
            ),
            page(100, AUDIT_FEED, at(0), _AUDIT_ELEMENTS),
            page(99, AUDIT_FEED, at(90), _AUDIT_ELEMENTS),
            page(101, CHATS_FEED, at(0), [*chat_listings, None, {"id": None}]),
            page(102, LOGS_FEED, at(0), log_files),
            page(103, LOGS_FEED, at(0), "<html>Bad gateway</html>"),
        ],
        "chat_transcripts": [
            transcript(1, "c1", at(1), [_MESSAGE | {"role": "lost"}], status=500),
            transcript(
                3,
                "c1",
                at(2),
                [_MESSAGE, None, {"id": "m2"}],
                name="a, b",
                nest={"x": [1.5]},
            ),
            transcript(
                2,
                "c1",
                at(70),
                [_MESSAGE, _MESSAGE | {"id": "m3", "role": 1}],
                nest=_DEEPLY_NESTED,
            ),
            transcript(4, "c2", at(2), None),
            transcript(5, "unlisted", at(2), [_MESSAGE | {"id": "m4"}]),
            (
                6,
                "4",
                at(2),
                200,
                json.dumps({"chat_messages": [_MESSAGE | {"id": "m5"}]}, indent=1),
            ),
            (7, "c3", at(2), None, None),
        ],
        "log_lines": lines + lines[:5],
        "feed_state": [(LOGS_FEED, at(-60), 10, 90)],
        "forwarded_ids": [("r2", LOGS_FEED, at(-60)), ("r1", AUDIT_FEED, at(-60))],
    }
