"""Agent usage and cost reports, and correlation of agent telemetry with the activity feed."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.analytics import conditions
from auditlake.functions.attributes import (
    get_attribute,
    parse_integer,
    numeric_text_or_null,
)
from auditlake.functions.times import DAY, FIVE_MINUTES, HOUR, bin_start, micros, recent
from auditlake.operators.joins import interval_join, next_row_join, salted_join

FOLLOWUP_COLUMNS = (
    "record_id",
    "user_email",
    "call_time",
    "cost_usd",
    "event_id",
    "event_time",
    "event_type",
)


def user_tool_calls(records: DataFrame, email: str) -> DataFrame:
    """Return the agent's tool calls for one user, with their parameters and outcomes."""
    calls = records.filter(
        (F.col("event_type") == "tool_call") & (F.col("user_email") == email)
    )
    tool_columns = [
        get_attribute(f"tool.{field}").alias(f"tool_{field}")
        for field in ("name", "parameters", "outcome")
    ]
    return calls.select("record_id", "event_time", *tool_columns)


def file_access_by_user(
    records: DataFrame, as_of: datetime, lookback: timedelta | None = DAY
) -> DataFrame:
    """Count the agent's file accesses per user and file path."""
    if lookback is not None:
        # Predicate pushdown works on the stored column but not on the derived `event_time`.
        records = records.filter(
            F.col("time_unix_nano") >= micros(as_of - lookback) * 1000
        )
    return (
        recent(records, as_of, lookback)
        .filter(F.col("event_type") == "file_access")
        .groupBy("user_email", get_attribute("file.path").alias("file_path"))
        .agg(F.count("*").alias("access_count"))
    )


def tool_usage_and_approvals(records: DataFrame) -> DataFrame:
    """Aggregate calls, failures, durations, users and decisions by organization, day and tool."""
    is_call = F.col("event_type") == "tool_call"
    tool_events = records.filter(
        F.col("event_type").isin("tool_call", "tool_decision")
    ).select(
        get_attribute("organization.id", "resource").alias("organization_id"),
        F.to_date("event_time").alias("day"),
        get_attribute("tool.name").alias("tool_name"),
        _normalized_email(),
        is_call.alias("is_call"),
        F.when(is_call, get_attribute("tool.outcome")).alias("outcome"),
        F.when(~is_call, get_attribute("decision")).alias("decision"),
        F.when(
            is_call, numeric_text_or_null(get_attribute("duration.ms")).cast("double")
        ).alias("duration"),
    )
    decisions = {
        "approved": "approved",
        "rejected": "rejected",
        "auto_permitted": "auto",
    }
    return tool_events.groupBy("organization_id", "day", "tool_name").agg(
        F.count_if("is_call").alias("calls"),
        F.count_if(F.col("outcome") == "failure").alias("failures"),
        *(
            F.count_if(F.col("decision") == value).alias(name)
            for name, value in decisions.items()
        ),
        F.count_distinct("user_email").alias("users"),
        F.avg("duration").alias("mean_duration_ms"),
        F.max("duration").alias("max_duration_ms"),
    )


def aggregate_by_prompt(records: DataFrame) -> DataFrame:
    """Aggregate record, tool call and file access counts, tokens, cost and time range by prompt."""
    cost = numeric_text_or_null(get_attribute("cost.usd")).cast("decimal(19,6)")
    return (
        records.filter(F.col("prompt_id").isNotNull())
        .groupBy("prompt_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("event_type") == "tool_call").alias("tool_calls"),
            F.count_if(F.col("event_type") == "file_access").alias("file_accesses"),
            _sum_or_zero(parse_integer(get_attribute("tokens.input"))).alias(
                "input_tokens"
            ),
            _sum_or_zero(parse_integer(get_attribute("tokens.output"))).alias(
                "output_tokens"
            ),
            _sum_or_zero(cost).cast("decimal(28,6)").alias("cost_usd"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def cost_usd() -> Column:
    """Parse the `cost.usd` attribute as a double, or null if it is not a plain number."""
    return numeric_text_or_null(get_attribute("cost.usd")).cast("double")


def find_costliest_prompt(records: DataFrame) -> str | None:
    """Return the costliest record's prompt ID, or None if no record has both a prompt and a cost."""
    record_costs = records.select(
        "prompt_id", "record_id", cost_usd().alias("cost")
    ).dropna()
    top_row = record_costs.orderBy(F.desc("cost"), "record_id").first()
    return top_row and top_row.prompt_id


def prompt_activity(
    records: DataFrame, events: DataFrame, prompt_id: str | None
) -> DataFrame:
    """Join one prompt's records to all chat events of the same user, with no time bound.

    The rows usually share one email, so the join is salted to mitigate skew.
    """
    prompt_records = records.filter(F.col("prompt_id") == F.lit(prompt_id)).select(
        "prompt_id",
        "record_id",
        F.col("event_time").alias("record_time"),
        "body",
        _normalized_email(),
    )
    chats = events.filter(conditions.chat_activity()).select(
        _normalized_email(),
        "event_id",
        "event_time",
        F.col("conversation_id").alias("chat_id"),
    )
    joined = salted_join(chats, prompt_records, ["user_email"], "event_id")
    return joined.select(*prompt_records.columns, "event_id", "event_time", "chat_id")


def costly_call_followups(
    records: DataFrame,
    events: DataFrame,
    min_cost: float = 1.0,
    max_delay: timedelta = FIVE_MINUTES,
    salts: int = 1,
) -> DataFrame:
    """Join each call above `min_cost` to all of its user's follow-up actions within `max_delay`.

    Supports streaming, where `salts` mitigates skew from high-volume users.
    """
    calls = _filter_costly_calls(records, min_cost)
    actions = _filter_followup_actions(events)
    joined = interval_join(
        calls, actions, ["user_email"], "call_time", "event_time", max_delay, salts
    )
    return joined.select(*FOLLOWUP_COLUMNS)


def match_costly_calls_to_next_event(
    records: DataFrame,
    events: DataFrame,
    min_cost: float = 1.0,
    max_delay: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Join each call above `min_cost` to its user's first follow-up action within `max_delay`."""
    return next_row_join(
        _filter_costly_calls(records, min_cost),
        _filter_followup_actions(events),
        ["user_email"],
        ("call_time", "record_id"),
        ("event_time", "event_id"),
        max_delay,
    ).select(*FOLLOWUP_COLUMNS)


def token_usage_by_model(metric_points: DataFrame) -> DataFrame:
    """Aggregate tokens, cost and distinct users by hour and model from delta sum metrics."""
    is_token_usage = F.col("name") == "token.usage"
    token_type = get_attribute("type")["stringValue"]
    value = F.col("value")
    return (
        metric_points.filter(
            (F.col("kind") == "sum") & F.col("name").isin("token.usage", "cost.usage")
        )
        .filter(F.col("event_time").isNotNull() & value.isNotNull())
        .groupBy(
            bin_start("event_time", HOUR).alias("hour"),
            get_attribute("model")["stringValue"].alias("model"),
        )
        .agg(
            _sum_or_zero(F.when(is_token_usage & (token_type == "input"), value)).alias(
                "input_tokens"
            ),
            _sum_or_zero(
                F.when(is_token_usage & (token_type == "output"), value)
            ).alias("output_tokens"),
            _sum_or_zero(F.when(~is_token_usage, value)).alias("cost_usd"),
            F.count_distinct(F.lower(get_attribute("user.email")["stringValue"])).alias(
                "users"
            ),
        )
    )


def _filter_costly_calls(records: DataFrame, min_cost: float) -> DataFrame:
    calls = records.select(
        "record_id",
        _normalized_email(),
        F.col("event_time").alias("call_time"),
        cost_usd().alias("cost_usd"),
    )
    return calls.filter(F.col("cost_usd") > min_cost).dropna(
        subset=["user_email", "call_time"]
    )


def _filter_followup_actions(events: DataFrame) -> DataFrame:
    actions = events.filter(
        conditions.followup_action() & F.col("user_email").isNotNull()
    )
    return actions.select(_normalized_email(), "event_id", "event_time", "event_type")


def _normalized_email() -> Column:
    return F.lower("user_email").alias("user_email")


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
