"""Reference SQL for DuckDB: what a query returns, stated over the landed tables.

Each ``<query>.sql`` file reads the landed tables as views named after them
(``flare_pulls``, ``cme_pulls``, ``storm_pulls``, ``live_readings``,
``archive_lines``, ``pull_log``) and uses the library's default parameters.
Tests run a query and its SQL over the same small tables and compare rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every query that has one."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
