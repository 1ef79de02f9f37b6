"""Feed definitions and normalization of raw records into events with standard fields."""

from auditlake.feeds.builtin import FEEDS, log_feed, resolve_feed, resolve_feeds
from auditlake.feeds.declaration import (
    STANDARD_FIELDS,
    Feed,
    Landing,
    Listing,
    table_landing,
)
from auditlake.feeds.normalization import (
    in_window,
    landed_units,
    normalize,
    usable,
    with_feed_fields,
)

__all__ = [
    "FEEDS",
    "STANDARD_FIELDS",
    "Feed",
    "Landing",
    "Listing",
    "in_window",
    "landed_units",
    "log_feed",
    "normalize",
    "resolve_feed",
    "resolve_feeds",
    "table_landing",
    "usable",
    "with_feed_fields",
]
