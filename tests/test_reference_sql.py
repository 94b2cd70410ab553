"""Every query with reference SQL returns exactly what the SQL returns.

Run over the smallest tables and over the dirty copy (nulls, repeated rows
and repeated keys).
"""

import pytest

from compare import diff
from heliofeed.plans import analytics, exports, live, marts, monitoring, raw, staging
from heliofeed.plans.sql import reference_sql
from heliofeed.streaming import live as live_stream
from heliofeed.streaming import refresh

MODULES = [raw, staging, marts, exports, live, monitoring, analytics, refresh, live_stream]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name, folder):
    base = f"{data_dir}/{folder}"
    assert diff(job(name)(spark, base), base, SQL[name]) is None
