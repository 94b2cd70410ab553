"""Feed time parsing, validation and export formatting.

Feed times are minute-precision UTC text such as ``2026-08-10T12:34Z``.
Parsing is strict: text that does not name a real calendar minute in exactly
that form stops the job with an error naming the value, whatever the
session's ANSI setting. NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark datetime pattern of feed times, and the shape every valid value has.
FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm'Z'"
FEED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z$"

# Export formats: event times without zone, build stamps with microseconds and offset.
EVENT_TIME_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
OFFSET_TIME_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_time_valid(c: Column | str) -> Column:
    """True when the text is NULL or a real minute written as yyyy-MM-ddTHH:mmZ."""
    c = _col(c)
    well_formed = c.rlike(FEED_TIME_PATTERN) & F.try_to_timestamp(c, F.lit(FEED_TIME_FORMAT)).isNotNull()
    return c.isNull() | F.coalesce(well_formed, F.lit(False))


def parse_feed_time(c: Column | str, name: str | None = None) -> Column:
    """Feed time text to TIMESTAMP_NTZ (UTC wall clock); invalid text raises."""
    label = name or (c if isinstance(c, str) else "feed time")
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(feed_time_valid(c), F.to_timestamp_ntz(c, F.lit(FEED_TIME_FORMAT)))
        .otherwise(F.raise_error(F.concat(F.lit(f"invalid feed time in {label}: '"), c, F.lit("'"))))
    )


def event_time_text(c: Column | str) -> Column:
    """Zoneless time as ISO text with seconds, as the archive publishes it."""
    return F.date_format(_col(c), EVENT_TIME_TEXT_FORMAT)


def iso_offset_text(c: Column | str) -> Column:
    """Zoned time as ISO text with six fraction digits and a +00:00 offset."""
    return F.date_format(_col(c), OFFSET_TIME_TEXT_FORMAT)


def month_text(c: Column | str) -> Column:
    """yyyy-MM of a timestamp."""
    return F.date_format(_col(c), "yyyy-MM")
