"""Payload field mappings and routing attributes for the four built-in polled feeds."""

from collections.abc import Iterable, Sequence

from auditlake import vocabulary as V
from auditlake.feeds.declaration import Feed, Landing, Listing
from auditlake.functions import json_fields as J
from auditlake.sources import chats, log_files
from auditlake.sources.pages import pages_to_records


def activity_feed() -> Feed:
    """Define the feed of admin, authentication and resource events with a flat, tagged actor."""
    user_id = J.string("actor.user_id")
    key_without_user = J.sql_expr(
        "IF({0} IS NULL, {1}, NULL)", user_id, J.string("actor.api_key_id")
    )
    return Feed(
        key=V.ACTIVITY_FEED,
        landing=Landing(
            "api_pages", lambda pages: pages_to_records(pages, V.ACTIVITY_FEED)
        ),
        event_id=J.text("id"),
        event_time=J.parse_rfc3339("created_at"),
        fields={
            "event_type": J.text("type"),
            "actor_type": J.text("actor.type"),
            "user_email": J.text("actor.email_address"),
            "login_email": J.text("actor.email_address"),
            "user_id": J.text("actor.user_id"),
            "actor_api_key_id": J.text("actor.api_key_id"),
            "subject_api_key_id": J.text("api_key_id"),
            "source_ip": J.text("actor.ip_address"),
            "user_agent": J.text("actor.user_agent"),
            "organization_id": J.text("organization_id"),
            "conversation_id": J.text("claude_chat_id"),
        },
        attributes={
            "activity_type": (J.string("type"), 256),
            "organization_id": (J.string("organization_id"), 64),
            "actor_type": (J.string("actor.type"), 64),
            "actor_user_id": (user_id, 256),
            "actor_api_key_id": (key_without_user, 256),
        },
        envelope_time=J.text("created_at"),
        classification=V.INTERNAL,
    )


def audit_feed() -> Feed:
    """Define the feed of admin, authentication and project events by session or API key actors."""
    is_session_actor = J.is_object("actor.session")
    is_api_key_actor = J.sql_expr(
        "NOT {0} AND {1}", is_session_actor, J.is_object("actor.api_key")
    )
    actor_type = J.case_when(
        [
            (is_session_actor, J.constant("session")),
            (is_api_key_actor, J.constant("api_key")),
        ]
    )
    session_email = J.text("actor.session.user.email")
    return Feed(
        key=V.AUDIT_FEED,
        landing=Landing(
            "api_pages", lambda pages: pages_to_records(pages, V.AUDIT_FEED)
        ),
        event_id=J.text("id"),
        event_time=J.unix_seconds("effective_at"),
        fields={
            "event_type": J.text("type"),
            "actor_type": actor_type,
            "user_email": J.coalesce(session_email, J.text("actor.api_key.user.email")),
            "login_email": session_email,
            "user_id": J.coalesce(
                J.text("actor.session.user.id"), J.text("actor.api_key.user.id")
            ),
            "actor_api_key_id": J.text("actor.api_key.id"),
            "subject_api_key_id": J.text(("api_key.created", "id")),
            "source_ip": J.text("actor.session.ip_address"),
            "project_id": J.text("project.id"),
        },
        attributes={
            "activity_type": (J.string("type"), 256),
            "project_id": (J.string("project.id"), 64),
            "actor_type": (actor_type, 64),
            "actor_user_id": (J.string("actor.session.user.id"), 256),
            "actor_api_key_id": (
                J.case_when([(is_api_key_actor, J.string("actor.api_key.id"))]),
                256,
            ),
        },
        envelope_time=J.format_iso_seconds(J.unix_seconds("effective_at")),
        classification=V.INTERNAL,
        whole_seconds=True,
    )


def chat_feed() -> Feed:
    """Define the feed of chat messages, each wrapped with its chat as `{chat, message}`."""
    return Feed(
        key=V.CHATS_FEED,
        landing=Landing(
            "chat_transcripts",
            chats.message_units,
            Listing("chat_id", chats.listed_chats),
        ),
        event_id=J.text("message.id"),
        event_time=J.parse_rfc3339("message.created_at"),
        fields={
            "event_type": J.constant(V.CHAT_MESSAGE_TYPE),
            "user_email": J.text("chat.user.email_address"),
            "user_id": J.text("chat.user.id"),
            "organization_id": J.text("chat.organization_id"),
            "project_id": J.text("chat.project_id"),
            "conversation_id": J.text("chat.id"),
            "role": J.text("message.role"),
            "content_text": J.joined_text("message.content.[].text", "\n"),
        },
        attributes={
            "chat_id": (J.string("chat.id"), 128),
            "organization_id": (J.string("chat.organization_id"), 64),
            "project_id": (J.string("chat.project_id"), 128),
            "actor_user_id": (J.string("chat.user.id"), 256),
            "message_role": (J.string("message.role"), 32),
        },
        envelope_time=J.text("message.created_at"),
        envelope_event=J.constant(V.CHAT_MESSAGE_TYPE),
        resends_history=True,
        content_path=("message", "content"),
    )


def log_feed(id_keys: Sequence[str] = log_files.ID_KEYS) -> Feed:
    """Define the feed of log file records, each wrapped as `{file_id, list_entry, record}`.

    The event ID is the first truthy value among `id_keys`, or else the record's `fallback_id`.
    """
    record_time_paths = [("record", key) for key in log_files.TIME_KEYS]
    file_time_paths = [("list_entry", key) for key in log_files.END_TIME_KEYS]
    category = J.text("list_entry.event_type")
    return Feed(
        key=V.LOGS_FEED,
        landing=Landing(
            "log_lines", log_files.record_units, Listing("file_id", log_files.manifest)
        ),
        event_id=J.first_truthy_text(
            *(("record", key) for key in id_keys), otherwise=J.column("fallback_id")
        ),
        event_time=J.first_truthy_timestamp(
            *record_time_paths, *file_time_paths, otherwise=J.column("ingest_time")
        ),
        fields={
            "event_type": category,
            "user_id": J.text("record.user_id"),
            "conversation_id": J.text("record.conversation_id"),
            "role": J.text("record.role"),
            "model": J.text("record.model"),
            "content_text": J.text("record.content"),
        },
        attributes={
            "log_file_id": (J.string("file_id"), 128),
            "event_type": (J.string("list_entry.event_type"), 64),
            "conversation_id": (J.string("record.conversation_id"), 128),
            "workspace_id": (J.string("record.workspace_id"), 64),
            "actor_user_id": (J.string("record.user_id"), 256),
            "message_role": (J.string("record.role"), 32),
            "model": (J.string("record.model"), 64),
        },
        envelope_time=J.first_truthy_timestamp_text(
            "record.created_at", "record.timestamp", "record.effective_at"
        ),
        envelope_event=J.sql_expr(
            "IF({0} <> '', {0}, {1})", category, J.constant(V.UNCATEGORIZED_LOG_TYPE)
        ),
        resends_history=True,
        content_path=("record", "content"),
    )


FEEDS = {
    feed.key: feed for feed in (activity_feed(), audit_feed(), chat_feed(), log_feed())
}


def resolve_feed(feed: Feed | str) -> Feed:
    """Return a `Feed` unchanged, or look up a built-in feed by key."""
    if isinstance(feed, Feed):
        return feed
    if feed not in FEEDS:
        raise ValueError(
            f"unknown feed {feed!r}; the built-in feeds are {', '.join(FEEDS)}"
        )
    return FEEDS[feed]


def resolve_feeds(feeds: Iterable[Feed | str]) -> list[Feed]:
    """Resolve each feed with `resolve_feed` and deduplicate by key."""
    return list({feed.key: feed for feed in map(resolve_feed, feeds)}.values())
