"""Column functions: feed time parsing, class split, descriptions, aurora level."""

import datetime as dt

import pytest

from heliofeed.functions import (
    aurora_level,
    describe_cme,
    describe_flare,
    event_time_text,
    feed_time_valid,
    flare_letter,
    flare_magnitude,
    iso_offset_text,
    linked_activity_ids,
    parse_feed_time,
)


def one(spark, value, expr, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_parse_feed_time(spark):
    assert one(spark, "2024-03-10T02:30Z", parse_feed_time("v")) == dt.datetime(2024, 3, 10, 2, 30)
    assert one(spark, None, parse_feed_time("v")) is None


@pytest.mark.parametrize("bad", ["", "2024-03-10T02:30:00Z", "2024-02-30T01:00Z", "2024-03-10 02:30Z",
                                 "2024-03-10T02:30+01:00"])
def test_parse_feed_time_rejects(spark, bad):
    assert one(spark, bad, feed_time_valid("v")) is False
    with pytest.raises(Exception, match="invalid feed time"):
        one(spark, bad, parse_feed_time("v"))


@pytest.mark.parametrize("cls,letter,mag", [("M2.3", "M", 2.3), ("X10", "X", 10.0), ("M", "M", None),
                                            ("Mabc", "M", None), (None, None, None)])
def test_flare_class(spark, cls, letter, mag):
    assert one(spark, cls, flare_letter("v")) == letter
    assert one(spark, cls, flare_magnitude("v")) == mag


def test_descriptions(spark):
    assert one(spark, None, describe_flare("v")) is None
    assert one(spark, "C8.2", describe_flare("v")) == "Class C8.2 solar flare"
    assert one(spark, "N10W20", describe_cme("v")) == "Coronal mass ejection from N10W20"
    assert one(spark, "", describe_cme("v")) == "Coronal mass ejection"
    assert one(spark, None, describe_cme("v")) == "Coronal mass ejection"


@pytest.mark.parametrize("kp,level", [(4.99, "low"), (5.0, "moderate"), (6.99, "moderate"), (7.0, "high"),
                                      (None, "low")])
def test_aurora_level(spark, kp, level):
    assert one(spark, kp, aurora_level("v"), "v double") == level


def test_export_time_text(spark):
    assert one(spark, dt.datetime(2024, 1, 1, 1, 2), event_time_text("v"), "v timestamp_ntz") == "2024-01-01T01:02:00"
    zoned = dt.datetime(2024, 1, 1, 1, 2, 3, 500000, tzinfo=dt.timezone.utc)
    assert one(spark, zoned, iso_offset_text("v"), "v timestamp") == "2024-01-01T01:02:03.500000+00:00"


def test_linked_activity_ids(spark):
    text = '[{"activityID": "A"}, {"activityID": ""}, {"other": 1}, 5, {"activityID": 7}, {"activityID": "B"}]'
    assert one(spark, text, linked_activity_ids("v")) == ["A", "B"]
    assert one(spark, "not json", linked_activity_ids("v")) == []
    assert one(spark, '{"activityID": "A"}', linked_activity_ids("v")) == []
    assert one(spark, None, linked_activity_ids("v")) == []
