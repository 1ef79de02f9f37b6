"""Threshold-based alert rules that share a single findings table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.analytics import conditions
from auditlake.functions.times import DAY, FIVE_MINUTES, HOUR, bin_start


@dataclass(frozen=True)
class AlertRule:
    """Alert when a `subject` has more than `threshold` matching events in a time bin of `width`."""

    name: str
    matches: Callable[[], Column]
    subject: str
    width: timedelta
    threshold: int

    def __post_init__(self):
        if DAY % self.width:
            raise ValueError(
                "alerts are stored by date, so a rule's bins must divide a day"
            )


RULES = (
    AlertRule(
        "failed_login_burst", conditions.failed_login, "user_email", FIVE_MINUTES, 5
    ),
    AlertRule("chat_spike", conditions.chat_prompt, "user_id", HOUR, 100),
    AlertRule("posture_change", conditions.posture_change, "organization_id", DAY, 0),
)

# Standard fields required by `RULES`.
RULE_FIELDS = ("event_type", "role", "user_email", "user_id", "organization_id")


def evaluate_rules(events: DataFrame, rules: Sequence[AlertRule] = RULES) -> DataFrame:
    """Evaluate all rules in one pass, returning `rule, vendor, subject, bin_start, event_count`."""
    rule_structs = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.when(rule.matches(), F.col(rule.subject)).alias("subject"),
            bin_start("event_time", rule.width).alias("bin_start"),
            F.lit(rule.threshold).alias("threshold"),
        )
        for rule in rules
    ]
    return (
        events.select("vendor", F.inline(F.array(*rule_structs)))
        .filter(F.col("subject").isNotNull())
        .groupBy("rule", "vendor", "subject", "bin_start", "threshold")
        .agg(F.count("*").alias("event_count"))
        .filter(F.col("event_count") > F.col("threshold"))
        .drop("threshold")
    )
