"""Cross-feed identity analytics: user timelines, identity resolution and API key lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake import vocabulary as V
from auditlake.analytics import conditions
from auditlake.operators.dedupe import first_row_per_key
from auditlake.operators.graph import connected_components, trace_roots
from auditlake.operators.joins import lookup_join
from auditlake.operators.ordered import with_position
from auditlake.storage.folders import materialize


def user_timeline(events: DataFrame, email: str | None = None) -> DataFrame:
    """Number each user's events by time, optionally for one `email` (case-insensitive)."""
    order_cols = ["event_time", "vendor", "event_id"]
    user_events = events.dropna(subset=["user_email", "event_time"]).select(
        F.lower("user_email").alias("user_email"), *order_cols, "event_type"
    )
    if email is not None:
        user_events = user_events.filter(F.col("user_email") == F.lower(F.lit(email)))
    numbered_events = with_position(user_events, ["user_email"], order_cols)
    return numbered_events.select("user_email", "position", *order_cols, "event_type")


def build_identity_clusters(events: DataFrame) -> DataFrame:
    """Cluster emails and platform accounts linked directly or transitively by shared events.

    Identifiers have the form `email:{address}` or `{platform}:{user id}`. The `cluster_id` is the
    smallest identifier in the cluster.
    """
    platform = F.when(
        conditions.vendor_in(V.ACTIVITY_FEED, V.CHATS_FEED), V.ACTIVITY_FEED
    )
    platform = platform.when(conditions.vendor_in(V.LOGS_FEED), V.AUDIT_FEED).otherwise(
        F.col("vendor")
    )
    email = _prefixed_identifier(F.lit("email"), F.lower("user_email"))
    account = _prefixed_identifier(platform, F.col("user_id"))
    edges = events.select(
        F.coalesce(email, account).alias("a"), F.coalesce(account, email).alias("b")
    )

    members = materialize(connected_components(materialize(edges.distinct().dropna())))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"]).select(
        F.col("node").alias("identifier"), "cluster_id", "cluster_size"
    )


def trace_api_key_lineage(events: DataFrame) -> DataFrame:
    """Trace each API key through its parent keys to the root key and the root key's creator.

    Keys whose lineage contains a cycle have a null root, depth and email.
    """
    creation_events = events.filter(
        conditions.key_creation() & F.col("subject_api_key_id").isNotNull()
    )
    api_keys = materialize(
        first_row_per_key(
            creation_events,
            ["vendor", "subject_api_key_id"],
            ["event_time", "event_id"],
        ).select(
            _key_node("subject_api_key_id").alias("node"),
            _key_node("actor_api_key_id").alias("parent"),
            "user_email",
        )
    )
    creators = api_keys.select(
        F.col("node").alias("root"), F.col("user_email").alias("root_email")
    )
    lineage = lookup_join(
        trace_roots(api_keys.select("node", "parent")), creators, ["root"]
    )
    return api_keys.join(lineage, "node", "left").select(
        "node.vendor",
        F.col("node.key").alias("api_key_id"),
        F.col("parent.key").alias("parent_key_id"),
        F.col("root.key").alias("root_key_id"),
        "depth",
        "root_email",
    )


def _prefixed_identifier(prefix: Column, value: Column) -> Column:
    return F.when(value != "", F.concat(prefix, F.lit(":"), value))


def _key_node(key_col: str) -> Column:
    return F.struct("vendor", F.col(key_col).alias("key"))
