"""Repeated captures of an archive."""

import datetime as dt

from heliofeed.llm import revisits


def test_repeated_captures_do_not_multiply(spark):
    tag = {"ETag": "1"}
    response = (1, "http://a.org/x", dt.datetime(2026, 1, 1), False, tag, "body")
    revisit = (2, "http://a.org/x", dt.datetime(2026, 1, 2), True, tag, None)
    other = [(3, "http://b.org/", dt.datetime(2026, 1, 1), False, tag, "other"), (4, "http://b.org/", dt.datetime(2026, 1, 1, 5), True, tag, None)]
    captures = spark.createDataFrame([response] * 3 + [revisit] * 2 + other, "record_id long, url string, captured_at timestamp, "
                                     "is_revisit boolean, headers map<string,string>, body string")
    got = [(r.record_id, r.response_id, r.body) for r in revisits.resolve_revisits(captures).collect()]
    assert sorted(got) == [(2, 1, "body"), (2, 1, "body"), (4, 3, "other")]
