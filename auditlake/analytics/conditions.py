"""Filter predicates on standard event fields, shared by reports and detections."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlake import vocabulary as V


def vendor_in(*vendors: str) -> Column:
    return F.col("vendor").isin(*vendors)


def event_type_in(vendors: Sequence[str], event_types: Sequence[str]) -> Column:
    return vendor_in(*vendors) & F.col("event_type").isin(*event_types)


def event_type_matches(vendors: Sequence[str], pattern: str) -> Column:
    return vendor_in(*vendors) & F.col("event_type").rlike(pattern)


def failed_auth() -> Column:
    return _event_type_in_by_vendor(V.FAILED_AUTH_TYPES)


def failed_login() -> Column:
    return event_type_in(V.AUDIT_FEEDS, V.FAILED_LOGIN_TYPES)


def successful_login() -> Column:
    return event_type_in([V.AUDIT_FEED], [V.LOGIN_TYPE])


def api_access() -> Column:
    """Match requests to the audit API itself."""
    return event_type_in([V.ACTIVITY_FEED], [V.API_ACCESS_TYPE])


def key_lifecycle() -> Column:
    return _event_type_in_by_vendor(V.KEY_LIFECYCLE_TYPES)


def key_creation() -> Column:
    return event_type_in(V.AUDIT_FEEDS, V.KEY_CREATION_TYPES)


def posture_change() -> Column:
    return event_type_in([V.ACTIVITY_FEED], V.POSTURE_TYPES)


def sso_or_allowlist() -> Column:
    return event_type_matches(V.AUDIT_FEEDS, V.SSO_OR_ALLOWLIST_PATTERN)


def admin_action() -> Column:
    return event_type_matches([V.AUDIT_FEED], V.ADMIN_ACTION_PATTERN)


def chat_activity() -> Column:
    return event_type_matches([V.ACTIVITY_FEED], V.CHAT_ACTIVITY_PATTERN)


def followup_action() -> Column:
    """Match actions on a key, workspace or skill."""
    return event_type_matches([V.ACTIVITY_FEED], V.FOLLOWUP_PATTERN)


def chat_prompt() -> Column:
    """Match chat messages sent by a user."""
    return vendor_in(V.CHATS_FEED) & (F.col("role") == "user")


def has_user_and_source_ip(email_column: str = "user_email") -> Column:
    """Match audit events with a non-null user email and source IP."""
    return (
        vendor_in(*V.AUDIT_FEEDS)
        & F.col(email_column).isNotNull()
        & F.col("source_ip").isNotNull()
    )


def _event_type_in_by_vendor(types_by_vendor: Mapping[str, Sequence[str]]) -> Column:
    return reduce(
        or_,
        (
            event_type_in([vendor], event_types)
            for vendor, event_types in types_by_vendor.items()
        ),
    )
