"""The rules for reading feeds, in plain Python and one row at a time, to compare the jobs with."""

import hashlib
import json
import re
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from auditlake.vocabulary import ACTIVITY_FEED, AUDIT_FEED, CHATS_FEED, LOGS_FEED

MALFORMED = object()
RECORD_TIMES = ("created_at", "timestamp", "effective_at", "event_time")

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_RFC_3339 = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", re.ASCII | re.I
)


class FloatLiteral(float):
    """A number with a fraction or exponent that remembers how it was written."""

    def __new__(cls, written: str):
        number = super().__new__(cls, written)
        number.written = written
        return number


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse(raw: str | None):
    def reject(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(raw or "", parse_float=FloatLiteral, parse_constant=reject)
    except ValueError:
        return MALFORMED


def rejection_reason(value) -> str | None:
    return (
        None
        if isinstance(value, dict)
        else "malformed" if value is MALFORMED else "not_object"
    )


def at(value, *keys: str):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def items(value, *keys: str) -> list:
    found = at(value, *keys)
    return found if isinstance(found, list) else []


def text(value, *keys: str) -> str | None:
    found = at(value, *keys)
    if isinstance(found, FloatLiteral):
        return found.written
    return json.dumps(found) if isinstance(found, int) else string(found)


def string(value, *keys: str, length: int | None = None) -> str | None:
    found = at(value, *keys)
    return found[:length] if isinstance(found, str) else None


def first_truthy(value, keys):
    return next(filter(None, (at(value, key) for key in keys)), None)


def from_text(value) -> datetime | None:
    try:
        readable = isinstance(value, str) and _RFC_3339.fullmatch(value)
        return (
            datetime.fromisoformat(value.upper()).astimezone(UTC) if readable else None
        )
    except (ValueError, OverflowError):
        return None


def parse_epoch_seconds(value) -> datetime | None:
    try:
        readable = isinstance(value, int | float) and not isinstance(value, bool)
        return _EPOCH + timedelta(seconds=int(value)) if readable else None
    except OverflowError:
        return None


def parse_timestamp(value) -> datetime | None:
    return from_text(value) or parse_epoch_seconds(value)


def get_record_id(record):
    return first_truthy(record, ("id", "event_id", "message_id"))


def synthetic_id(file_id: str, record: dict) -> str:
    canonical = json.dumps(record, sort_keys=True, separators=(",", ":"))
    return "_".join(
        ["synthetic", file_id, hashlib.sha256(canonical.encode()).hexdigest()[:32]]
    )


@dataclass
class EventCopy:
    vendor: str
    payload: object
    arrived: datetime | None = None
    origin: tuple = ()
    fallback_id: str | None = None

    @property
    def event_id(self) -> str | None:
        if self.vendor == LOGS_FEED:
            own = get_record_id(at(self.payload, "record"))
            return text(own) if own else self.fallback_id
        return text(self._event, "id")

    @property
    def event_time(self) -> datetime | None:
        if self.vendor == LOGS_FEED:
            written = first_truthy(
                at(self.payload, "record"), RECORD_TIMES
            ) or get_file_end_time(self._entry)
            return parse_timestamp(written) if written else self.arrived
        if self.vendor == AUDIT_FEED:
            return parse_epoch_seconds(at(self.payload, "effective_at"))
        return from_text(at(self._event, "created_at"))

    @property
    def event_type(self) -> str | None:
        if self.vendor == LOGS_FEED:
            return text(self._entry, "event_type")
        return (
            "claude_chat_message"
            if self.vendor == CHATS_FEED
            else text(self.payload, "type")
        )

    @property
    def reason(self) -> str | None:
        missing = (
            "missing_id"
            if not self.event_id
            else None if self.event_time else "bad_time"
        )
        return rejection_reason(self.payload) or missing

    @property
    def hour(self) -> datetime:
        return self.arrived.replace(minute=0, second=0, microsecond=0)

    @property
    def _event(self):
        return (
            at(self.payload, "message") if self.vendor == CHATS_FEED else self.payload
        )

    @property
    def _entry(self):
        return at(self.payload, "list_entry")


def get_file_end_time(entry):
    return first_truthy(entry, ("end_time", "last_end_time"))


def elements(data_dir: str, vendor: str) -> list[EventCopy]:
    """Every element of a feed's pages, in order of arrival."""
    return _sort_by_arrival(
        EventCopy(vendor, element, page["fetched_at"], (page["page_id"], position))
        for page in table(data_dir, "api_pages")
        if page["vendor"] == vendor
        for position, element in enumerate(items(parse(page["body"]), "data"), 1)
    )


def manifest(data_dir: str) -> dict[str, EventCopy]:
    entries = reversed(elements(data_dir, LOGS_FEED))
    return {name: entry for entry in entries if (name := text(entry.payload, "id"))}


def lines(data_dir: str) -> dict[tuple[str, int], str]:
    return {
        (row["file_id"], row["line_no"]): row["line"]
        for row in table(data_dir, "log_lines")
    }


def read_landed_copies(data_dir: str, vendor: str) -> list[EventCopy]:
    """A feed's usable copies, in order of arrival."""
    if vendor in (ACTIVITY_FEED, AUDIT_FEED):
        copies = elements(data_dir, vendor)
    else:
        copies = _sort_by_arrival(
            _messages(data_dir) if vendor == CHATS_FEED else _read_log_records(data_dir)
        )
    return [copy for copy in copies if copy.reason is None]


def deduplicate(copies: list[EventCopy], seen=()) -> list[EventCopy]:
    kept = {
        copy.event_id: copy for copy in reversed(copies) if copy.event_id not in seen
    }
    return list(kept.values())


def read_feed_state(
    data_dir: str, vendor: str
) -> tuple[frozenset, datetime | None, timedelta]:
    """A feed's ledger, watermark and first-run lookback, as the input tables have them."""
    ids = table(data_dir, "forwarded_ids")
    row = {row["vendor"]: row for row in table(data_dir, "feed_state")}.get(vendor, {})
    seen = frozenset(entry["event_id"] for entry in ids if entry["vendor"] == vendor)
    return (
        seen,
        row.get("watermark"),
        timedelta(minutes=row.get("lookback_minutes", 60)),
    )


def simulate_ticks(
    copies, schedule, seen=frozenset(), watermark=None, lookback=timedelta(hours=1)
):
    """For each tick: its time, whether it is a first run, new copies, skipped and watermark."""
    for now in schedule:
        start = watermark - timedelta(seconds=300) if watermark else now - lookback
        visible = [
            c for c in copies if c.arrived <= now and start <= c.event_time <= now
        ]
        new, first_run = deduplicate(visible, seen), watermark is None
        seen |= {copy.event_id for copy in new}
        watermark = max(
            filter(None, [watermark, *(c.event_time for c in new)]), default=None
        )
        yield now, first_run, new, len(visible) - len(new), watermark


def _messages(data_dir: str):
    listed = {text(listing.payload, "id") for listing in elements(data_dir, CHATS_FEED)}
    for row in table(data_dir, "chat_transcripts"):
        body = parse(row["body"])
        if row["chat_id"] in listed and row["status_code"] == 200:
            for position, message in enumerate(items(body, "chat_messages")):
                chat = {
                    key: value for key, value in body.items() if key != "chat_messages"
                }
                origin = (row["fetch_id"], position, row["chat_id"])
                yield EventCopy(
                    CHATS_FEED,
                    {"chat": chat, "message": message},
                    row["fetched_at"],
                    origin,
                )


def _read_log_records(data_dir: str):
    files = manifest(data_dir)
    for (file_id, line_no), line in lines(data_dir).items():
        record, entry = parse(line), files.get(file_id)
        if entry and isinstance(record, dict):
            payload = {
                "file_id": file_id,
                "list_entry": entry.payload,
                "record": record,
            }
            fallback = synthetic_id(file_id, record)
            yield EventCopy(
                LOGS_FEED, payload, entry.arrived, (file_id, line_no), fallback
            )


def _sort_by_arrival(copies) -> list[EventCopy]:
    return sorted(copies, key=lambda copy: (copy.arrived, copy.origin))
