"""heliofeed: a Spark pipeline for space-weather event feeds.

It lands the daily pulls of three event feeds (solar flares, coronal mass
ejections, geomagnetic storms) and a live Kp feed, normalises their nested
records into keyed raw tables, merges repeated and revised records
idempotently, types them in staging relations, builds the aurora outlook and
the event timeline, and publishes a snapshot and a growing event archive.

Every job is a DataFrame plan; Spark plans, shuffles and scales it.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
