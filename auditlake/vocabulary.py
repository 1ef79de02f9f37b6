"""Constants for vendor feeds, event types, attribute names and text patterns."""

# Feed keys, as stored in the `vendor` column.
ACTIVITY_FEED = "anthropic"
AUDIT_FEED = "openai"
CHATS_FEED = "anthropic_chats"
LOGS_FEED = "openai_conversations"
TELEMETRY_FEED = "cowork"

AUDIT_FEEDS = (ACTIVITY_FEED, AUDIT_FEED)
CONTENT_FEEDS = (CHATS_FEED, LOGS_FEED)
POLLED_FEEDS = AUDIT_FEEDS + CONTENT_FEEDS

# Authentication failure event types, per feed.
FAILED_AUTH_TYPES = {
    ACTIVITY_FEED: (
        "sso_login_failed",
        "magic_link_login_failed",
        "social_login_failed",
    ),
    AUDIT_FEED: ("login.failed", "logout.failed"),
}

# Event types that count towards a burst of failed logins, on either audit feed.
FAILED_LOGIN_TYPES = ("sso_login_failed", "magic_link_login_failed", "login.failed")

# Event types that create, update or delete an API key, per feed.
KEY_LIFECYCLE_TYPES = {
    ACTIVITY_FEED: (
        "api_key_created",
        "api_key_updated",
        "admin_api_key_created",
        "admin_api_key_updated",
        "admin_api_key_deleted",
        "platform_api_key_created",
        "platform_api_key_updated",
        "scoped_api_key_deleted",
        "scoped_api_key_updated",
    ),
    AUDIT_FEED: ("api_key.created", "api_key.updated", "api_key.deleted"),
}

# API key creation event types: the subset that triggers alerts, then the full set.
WATCHED_KEY_CREATION_TYPES = (
    "admin_api_key_created",
    "platform_api_key_created",
    "api_key.created",
)
KEY_CREATION_TYPES = ("api_key_created", *WATCHED_KEY_CREATION_TYPES)

# Activity types that change compliance settings or export the audit log.
POSTURE_TYPES = (
    "org_compliance_api_settings_updated",
    "audit_log_export_started",
    "audit_log_export_accessed",
)

# Individual event types.
API_ACCESS_TYPE = "compliance_api_accessed"
LOGIN_TYPE = "login.succeeded"
CHAT_MESSAGE_TYPE = "claude_chat_message"
UNCATEGORIZED_LOG_TYPE = "openai_compliance_log"

# Unanchored, case-sensitive regexes for matching event types.
SSO_OR_ALLOWLIST_PATTERN = r"(sso_|ip_allowlist)"
ADMIN_ACTION_PATTERN = r"(api_key|service_account|user|role|invite)\."
CHAT_ACTIVITY_PATTERN = r"claude_chat_"
FOLLOWUP_PATTERN = r"(api_key|workspace|skill)_"

# Event types by security topic. A trailing `*` matches any suffix.
TOPICS = {
    "key_creation": WATCHED_KEY_CREATION_TYPES,
    "logins": ("sso_login_*", "magic_link_login_*", "login.succeeded", "login.failed"),
    "sso_access": ("org_sso_*", "scim.*", "sso_user.*"),
    "compliance_access": ("admin_api_key_*", "org_compliance_api_settings_updated"),
    "rate_limits": ("platform_workspace_rate_limit_updated", "rate_limit.updated"),
    "downloads": ("platform_file_content_downloaded",),
}

# Patterns for sensitive data. In Java regexes, \d and \w match ASCII only.
CARD_PATTERN = r"(?<!\w)\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}(?!\w)"
SSN_PATTERN = r"(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)"
SECRET_MARKERS = ("AKIA", "ghp_")
SECRET_PATTERN = f"(?:{'|'.join(SECRET_MARKERS)})[A-Za-z0-9]*"

# Resource attributes set on all telemetry, and record attributes that are never stored.
TELEMETRY_TAGS = {"_vendor": "anthropic", "_product": "claude_cowork"}
AUTHORIZATION_KEYS = (
    "http.request.header.authorization",
    "http.request.header.proxy_authorization",
)

# Data classifications: metadata feeds are internal; feeds with user content are restricted.
INTERNAL = "Internal"
RESTRICTED = "Restricted"
