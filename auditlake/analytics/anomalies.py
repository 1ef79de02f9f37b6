"""Rank daily user activity by its deviation from each user's baseline.

Each active day is described by a few log-scaled signals. The baseline is the user's other active
days, shrunk towards a global prior to avoid overfitting short histories. Only positive deviations
count, and a day with several elevated signals outranks one with a single spike.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake import vocabulary as V
from auditlake.analytics import conditions
from auditlake.analytics.agents import cost_usd
from auditlake.operators.dedupe import union_feeds
from auditlake.operators.ordered import with_position
from auditlake.storage.folders import materialize

SIGNALS = ("logins", "failed_logins", "addresses", "chat_prompts", "agent_cost_usd")

# Weight of the global prior, in equivalent days of user history.
PRIOR_DAYS = 10
# Variance floor, so that one event in a near-constant signal cannot produce a huge score.
MIN_VARIANCE = 0.1
SUSPICIOUS_SCORE = 5.0


def build_daily_user_signals(events: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate `SIGNALS` by lowercased `user_email` and `day`, for active days only."""
    is_successful_login = conditions.event_type_matches(
        V.AUDIT_FEEDS, r"login[._]succeeded$"
    )
    activity = union_feeds(
        events.select(
            "user_email",
            "event_time",
            "source_ip",
            is_successful_login.alias("login"),
            conditions.failed_auth().alias("failure"),
            conditions.chat_prompt().alias("prompt"),
        ),
        records.select(
            "user_email", "event_time", cost_usd().cast("decimal(19,6)").alias("cost")
        ),
    )
    return (
        activity.dropna(subset=["user_email", "event_time"])
        .groupBy(
            F.lower("user_email").alias("user_email"),
            F.to_date("event_time").alias("day"),
        )
        .agg(
            F.count_if("login").alias("logins"),
            F.count_if("failure").alias("failed_logins"),
            F.count_distinct("source_ip").alias("addresses"),
            F.count_if("prompt").alias("chat_prompts"),
            F.greatest(F.sum("cost").cast("double"), F.lit(0.0)).alias(
                "agent_cost_usd"
            ),
        )
    )


def rank_user_days(
    daily_signals: DataFrame, score_threshold: float = SUSPICIOUS_SCORE
) -> DataFrame:
    """Score and rank the output of `build_daily_user_signals`.

    Adds `score`, `main_signal`, `suspicious` and a 1-based `rank`. The score is the L2 norm of the
    signals' positive z-scores.
    """
    daily_signals = materialize(daily_signals)
    moments = daily_signals.agg(
        *(F.array(F.avg(F.log1p(name)), F.var_pop(F.log1p(name))) for name in SIGNALS)
    ).first()
    z_scores = {
        f"_{name}": _signal_z_score(name, *stats)
        for name, stats in zip(SIGNALS, moments, strict=True)
    }
    score = F.bround(
        F.sqrt(reduce(add, (F.col(column) ** 2 for column in z_scores))), 6
    )
    top_signal = F.greatest(
        *(
            F.struct(F.col(f"_{name}").alias("rise"), F.lit(name).alias("signal"))
            for name in SIGNALS
        )
    )
    scored = daily_signals.withColumns(z_scores).select(
        *daily_signals.columns,
        score.alias("score"),
        F.when(score > 0, top_signal["signal"]).alias("main_signal"),
        (score >= score_threshold).alias("suspicious"),
    )
    with_rank_keys = scored.withColumns(
        {"_all": F.lit(0), "_descending": -F.col("score")}
    )
    ranked = with_position(
        with_rank_keys, ["_all"], ["_descending", "user_email", "day"], "rank"
    )
    return ranked.select("rank", *scored.columns).orderBy("rank")


def _signal_z_score(
    signal: str, global_mean: float | None, global_variance: float | None
) -> Column:
    """Return a day's z-score against the user's leave-one-out baseline, floored at zero."""
    # A user has at most one row per day, so window partitions stay small.
    user_window = Window.partitionBy("user_email")
    value = F.log1p(signal) - F.lit(global_mean)
    weight = F.count("*").over(user_window) - 1 + PRIOR_DAYS
    mean = (F.sum(value).over(user_window) - value) / weight
    sum_squares = (
        F.sum(value**2).over(user_window)
        - value**2
        + PRIOR_DAYS * F.lit(global_variance)
    )
    variance = F.greatest(sum_squares / weight - mean**2, F.lit(MIN_VARIANCE))
    return F.greatest((value - mean) / F.sqrt(variance), F.lit(0.0))
