"""File feed definitions: file name rules, parsing options and target tables."""

from wharfinger.feeds.readership import (
    FEED_A,
    FEED_B,
    FEED_C,
    FEED_D,
    FEED_E,
    READERSHIP_FEEDS,
)
from wharfinger.feeds.receivables import (
    ACTION_FEED,
    KPI_FEED,
    RECEIVABLES_FEEDS,
    TRANSACTION_FEED,
)
from wharfinger.feeds.spec import Feed

ALL_FEEDS = READERSHIP_FEEDS + RECEIVABLES_FEEDS
HEADED_FEEDS = tuple(feed for feed in ALL_FEEDS if not feed.layout.fixed_names)

__all__ = [
    "ACTION_FEED",
    "ALL_FEEDS",
    "FEED_A",
    "FEED_B",
    "FEED_C",
    "FEED_D",
    "FEED_E",
    "HEADED_FEEDS",
    "KPI_FEED",
    "READERSHIP_FEEDS",
    "RECEIVABLES_FEEDS",
    "TRANSACTION_FEED",
    "Feed",
]
