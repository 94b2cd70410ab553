"""Small landed tables built from Python rows; unspecified fields are NULL."""

from __future__ import annotations

import datetime as dt

from heliofeed import schemas

PULLED = dt.datetime(2026, 1, 20, 6, 0, tzinfo=dt.timezone.utc)


def _rows(schema, records):
    names = [f.name for f in schema.fields]
    return [r if isinstance(r, tuple) else tuple(r.get(n) for n in names) for r in records]


def land(spark, folder: str, flares=(), cmes=(), storms=(), live=(), archive=(), pull_log=(), skip=()) -> str:
    """Write each table (except those in ``skip``) as ``<folder>/<table>.parquet``; return the folder."""
    tables = [("flare_pulls", schemas.FLARE_PULLS, flares), ("cme_pulls", schemas.CME_PULLS, cmes),
              ("storm_pulls", schemas.STORM_PULLS, storms), ("live_readings", schemas.LIVE_READINGS, live),
              ("archive_lines", schemas.ARCHIVE_LINES, archive), ("pull_log", schemas.PULL_LOG, pull_log)]
    for name, schema, records in tables:
        if name in skip:
            continue
        filled = [{"pulled_at": PULLED, **r} for r in records] if name.endswith("_pulls") else list(records)
        spark.createDataFrame(_rows(schema, filled), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def flare(pull_id, pos, key, **fields):
    return {"pull_id": pull_id, "payload_pos": pos, "flrID": key, "beginTime": "2026-01-10T00:00Z", **fields}


def storm(pull_id, pos, key, readings=None, **fields):
    kp = None if readings is None else [{"observedTime": t, "kpIndex": k, "source": "s"} for t, k in readings]
    return {"pull_id": pull_id, "payload_pos": pos, "gstID": key, "startTime": "2026-01-10T00:00Z",
            "allKpIndex": kp, **fields}


def cme(pull_id, pos, key, **fields):
    return {"pull_id": pull_id, "payload_pos": pos, "activityID": key, "startTime": "2026-01-10T00:00Z", **fields}
