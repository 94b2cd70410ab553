"""Column expressions used across the pipeline; all run inside the JVM."""

from heliofeed.functions.events import (
    EVENT_TYPES,
    aurora_level,
    describe_cme,
    describe_flare,
    describe_storm,
    flare_letter,
    flare_magnitude,
)
from heliofeed.functions.json_fields import instruments_text, linked_activity_ids
from heliofeed.functions.times import (
    FEED_TIME_FORMAT,
    FEED_TIME_PATTERN,
    event_time_text,
    feed_time_valid,
    iso_offset_text,
    month_text,
    parse_feed_time,
)

__all__ = [
    "EVENT_TYPES",
    "FEED_TIME_FORMAT",
    "FEED_TIME_PATTERN",
    "aurora_level",
    "describe_cme",
    "describe_flare",
    "describe_storm",
    "event_time_text",
    "feed_time_valid",
    "flare_letter",
    "flare_magnitude",
    "instruments_text",
    "iso_offset_text",
    "linked_activity_ids",
    "month_text",
    "parse_feed_time",
]
