"""Readers for landed pulls, the pull log, live readings and the archive."""

from heliofeed.sources.archive import (
    ArchiveRead,
    archive_rows,
    read_archive_lines,
    read_json_array_archive,
    read_json_lines_archive,
)
from heliofeed.sources.feed_json import read_feed_responses
from heliofeed.sources.landing import (
    read_cme_pulls,
    read_flare_pulls,
    read_live_readings,
    read_pull_log,
    read_storm_pulls,
    table_path,
)

__all__ = [
    "ArchiveRead",
    "archive_rows",
    "read_archive_lines",
    "read_cme_pulls",
    "read_flare_pulls",
    "read_feed_responses",
    "read_json_array_archive",
    "read_json_lines_archive",
    "read_live_readings",
    "read_pull_log",
    "read_storm_pulls",
    "table_path",
]
