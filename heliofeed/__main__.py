"""Run one job from the command line.

    python -m heliofeed JOB LANDING [--param NAME=VALUE ...] [--show N] [--write PATH]

LANDING is the folder of landed tables. Parameters are passed to the job as
keyword arguments (text; dates and instants as ISO text). The result is shown,
or written as Parquet to PATH. ``python -m heliofeed --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from heliofeed.plans import alerts, analytics, backfill, exports, history, live, marts, monitoring, months, publications, raw, staging
from heliofeed.session import build_session
from heliofeed.streaming import live as live_stream
from heliofeed.streaming import refresh

MODULES = [raw, staging, marts, exports, live, monitoring, analytics, alerts, publications, backfill, history, months, refresh, live_stream]


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, base, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="heliofeed", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("landing", nargs="?")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--write", metavar="PATH")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        print("\n".join(known))
        return 0
    if args.job not in known or not args.landing:
        parser.error(f"unknown job {args.job!r} or missing landing folder; see --list")
    job = known[args.job]
    defaults = {n: p.default for n, p in inspect.signature(job).parameters.items()}
    params = {}
    for item in args.param:
        name, value = item.split("=", 1)
        default = defaults.get(name)
        # Numbers take the type of the parameter's default, lists are cut at commas; everything else stays text.
        if isinstance(default, (list, tuple)):
            params[name] = value.split(",")
        else:
            params[name] = type(default)(value) if isinstance(default, (int, float)) else value
    logging.basicConfig(format="%(message)s")
    logging.getLogger("heliofeed").setLevel(logging.INFO)
    spark = build_session(args.master, shuffle_partitions=8 if args.master.startswith("local") else None)
    result = job(spark, args.landing, **params)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
