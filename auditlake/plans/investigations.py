"""Queries for investigating a user, prompt or API key, and for identity resolution."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from auditlake.analytics import agents, conditions, content, identity
from auditlake.operators.dedupe import union_feeds
from auditlake.plans.inputs import (
    AS_OF,
    SUBJECT_EMAIL,
    SUBJECT_USER_ID,
    read_events,
    read_records,
)
from auditlake.sources.agent_records import as_events
from auditlake.vocabulary import (
    ACTIVITY_FEED,
    AUDIT_FEEDS,
    CHATS_FEED,
    CONTENT_FEEDS,
    POLLED_FEEDS,
)


def user_conversations(
    spark: SparkSession,
    data_dir: str,
    *,
    email: str = SUBJECT_EMAIL,
    user_id: str = SUBJECT_USER_ID,
) -> DataFrame:
    """Return all messages that a user sent or received on either platform."""
    fields = [
        "user_email",
        "user_id",
        "conversation_id",
        "role",
        "model",
        "content_text",
    ]
    events = read_events(
        spark,
        data_dir,
        CONTENT_FEEDS,
        fields,
        content.is_message_for_user(email, user_id),
    )
    return content.user_conversations(events, email, user_id)


def user_tool_calls(
    spark: SparkSession, data_dir: str, *, email: str = SUBJECT_EMAIL
) -> DataFrame:
    """Return the agent's tool calls for a user."""
    return agents.user_tool_calls(read_records(spark, data_dir), email)


def file_access_by_user(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the files that the agent accessed for each user in the last day."""
    return agents.file_access_by_user(read_records(spark, data_dir), as_of)


def prompt_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, tool calls, file accesses, tokens, cost and time span per prompt."""
    return agents.aggregate_by_prompt(read_records(spark, data_dir))


def prompt_activity(
    spark: SparkSession, data_dir: str, *, prompt_id: str | None = None
) -> DataFrame:
    """Correlate telemetry for a prompt (the costliest by default) with its user's chat events."""
    records = read_records(spark, data_dir)
    if prompt_id is None:
        prompt_id = agents.find_costliest_prompt(records)
    fields = ["event_type", "user_email", "conversation_id"]
    events = read_events(
        spark, data_dir, [ACTIVITY_FEED], fields, conditions.chat_activity()
    )
    return agents.prompt_activity(records, events, prompt_id)


def user_timeline(
    spark: SparkSession, data_dir: str, *, email: str | None = None
) -> DataFrame:
    """Return each user's feed and telemetry events in time order, optionally for one `email`."""
    events = read_events(
        spark, data_dir, [*AUDIT_FEEDS, CHATS_FEED], ["event_type", "user_email"]
    )
    telemetry = as_events(read_records(spark, data_dir))
    return identity.user_timeline(union_feeds(events, telemetry), email)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster linked emails and platform accounts, including renamed and reissued ones."""
    events = read_events(spark, data_dir, POLLED_FEEDS, ["user_email", "user_id"])
    return identity.build_identity_clusters(events)


def api_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each API key through its parent keys to the root key and its creator."""
    fields = ["event_type", "user_email", "actor_api_key_id", "subject_api_key_id"]
    events = read_events(
        spark, data_dir, AUDIT_FEEDS, fields, conditions.key_creation()
    )
    return identity.trace_api_key_lineage(events)
