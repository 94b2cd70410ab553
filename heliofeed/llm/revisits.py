"""Not-modified captures of a web archive, resolved to the response they confirm.

A revisit record says that a page had not changed and holds no body. It is
joined to the latest earlier full response of the same canonical URL. If their
validators agree, the revisit gets that response's body, and its headers are
the stored ones updated by those that a not-modified answer may change.

The as-of join runs in time buckets. Within a bucket a window finds the last
response before each revisit; for the others, the last response of earlier
buckets comes from a table with one row per URL and bucket. So a URL with very
many captures is spread over its buckets. Only identifiers and times go
through the windows; headers and bodies join last.

Defined results: a response at the same instant is not earlier; of several at
one instant the greatest record_id counts; a revisit without an earlier
response, without a common validator or with a differing one stays without a
body, and ``resolution`` says why; null URLs and null times never match; null
headers count as none; header names are compared in lower case, the first of
equal names counts; each repeated row of a revisit gives one row, and repeated
rows of a response count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliofeed.llm.storage import saved

BUCKET_SECONDS = 86_400
VALIDATORS = ("etag", "last-modified", "digest")
#: Headers that describe the stored body; a not-modified answer does not change them.
BODY_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and default port; no scheme, fragment or final slash."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z]+://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/$", "")
    return F.concat(host, rest)


def _headers(headers: Column) -> Column:
    """The headers with lower-case names, the first of each name."""
    entries = F.transform(F.coalesce(F.map_entries(headers), F.array()),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1))


def _once(stored: DataFrame) -> DataFrame:
    """``stored`` with one row for each response_id; only rows whose id repeats are shuffled."""
    repeated = stored.groupBy(F.col("response_id").alias("repeated_id")).agg(F.count("*").alias("n")).where("n > 1")
    repeated = saved(repeated.select("repeated_id"), "repeated_responses")
    same = stored["response_id"] == repeated["repeated_id"]
    return stored.join(repeated, same, "left_anti").union(
        stored.join(repeated, same, "left_semi").dropDuplicates(["response_id"]))


def resolve_revisits(captures: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every revisit of ``captures`` with the response it confirms.

    ``captures`` has record_id, url, captured_at, is_revisit, headers (a map)
    and body. Returns record_id, url, captured_at, response_id, resolution
    (resolved, no response, no validator or changed), headers and body.
    """
    rows = captures.select("record_id", "url", "captured_at", "is_revisit", _headers(F.col("headers")).alias("headers"), "body")
    key = [canonical_url(F.col("url")).alias("page"), F.floor(F.unix_micros("captured_at") / (1_000_000 * bucket_seconds)).alias("bucket")]
    response = F.when(~F.col("is_revisit"), F.struct("captured_at", "record_id"))
    events = rows.select(*key, "captured_at", "is_revisit", "record_id", response.alias("response")).where("page is not null and bucket is not null")

    last = events.groupBy("page", "bucket").agg(F.max("response").alias("last"))
    earlier_buckets = Window.partitionBy("page").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("page", "bucket", F.max("last").over(earlier_buckets).alias("carried"))
    before = Window.partitionBy("page", "bucket").orderBy(F.col("captured_at"), F.col("is_revisit").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    found = (events.withColumn("own", F.max("response").over(before)).where("is_revisit").join(carried, ["page", "bucket"])
             .groupBy("record_id").agg(F.max(F.coalesce("own", "carried")).alias("latest"))
             .select("record_id", F.col("latest.record_id").alias("response_id")))

    stored = rows.where("not is_revisit").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), F.col("body").alias("stored_body"))
    joined = (rows.where("is_revisit").drop("body").join(found, "record_id", "left").join(_once(stored), "response_id", "left"))
    pairs = [(F.col("headers")[v], F.col("stored")[v]) for v in VALIDATORS]
    common = F.greatest(*(F.coalesce(a.isNotNull() & b.isNotNull(), F.lit(False)) for a, b in pairs))
    differs = F.greatest(*(F.coalesce(a != b, F.lit(False)) for a, b in pairs))
    resolution = (F.when(F.col("response_id").isNull(), "no response").when(~common, "no validator")
                  .when(differs, "changed").otherwise("resolved"))
    updates = F.map_filter("headers", lambda name, _: ~name.isin(*BODY_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(updates), name)), updates)
    resolved = F.col("resolution") == "resolved"
    return joined.withColumn("resolution", resolution).select(
        "record_id", "url", "captured_at", "response_id", "resolution",
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("stored_body")).alias("body"))
