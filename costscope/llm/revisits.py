"""Resolution of "not modified" records in web archives.

A crawler that gets status 304 stores no page, only that it hasn't changed.
Each such revisit is joined to the latest earlier full response of the same URL;
if their validators agree, it gets that response's body, and its headers with
those that a 304 response may update.

The as-of join works in two steps, so that one URL may hold any share of all
records: within each ``BUCKET_SECONDS`` of a URL, and from the last full response
of each bucket to the buckets after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600

#: Headers that a 304 response replaces in the stored response.
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: str = "url") -> Column:
    """URL without scheme, "www.", default port, fragment and closing slash, its host in lower case."""
    bare = F.regexp_replace(F.trim(F.col(url)), r"^[A-Za-z][A-Za-z0-9+.\-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/$", ""))


def _validators_agree(old: Column, new: Column) -> Column:
    """ETags are compared if both records have one, weakly; else both dates of last change; else nothing contradicts."""
    tag = lambda x: F.regexp_replace(x["etag"], "^W/", "")
    return F.coalesce(tag(old) == tag(new), old["last-modified"] == new["last-modified"], F.lit(True))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every record of ``captures`` with status 304, and what it stands for.

    ``captures`` has record_id (unique), url, captured_at (timestamp), status,
    headers (a map with lower-case names) and body.  Returns record_id, url,
    captured_at, ``original_id``, ``outcome``, headers and body.  The outcome is
    ``resolved``, ``changed`` if the validators contradict each other, or ``missing``
    if the URL has no earlier full response; for the last two, body is null and the
    headers are the record's own.  Of full responses at one instant the one with
    the largest id counts.  Records without url or time resolve nothing and stay
    ``missing``; other columns are ignored.
    """
    micros = F.unix_micros("captured_at")
    keys = captures.select(
        "record_id", "status", canonical_url().alias("page"), micros.alias("at"), F.floor(micros / (BUCKET_SECONDS * 1_000_000)).alias("bucket")
    ).where("page is not null and at is not null and status in (200, 304)")
    full = F.when(F.col("status") == 200, F.struct("at", "record_id"))
    carried = (
        keys.groupBy("page", "bucket").agg(F.max(full).alias("last"))
        .withColumn("before", F.max("last").over(Window.partitionBy("page").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .select("page", "bucket", "before")
    )
    earlier = Window.partitionBy("page", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    matched = (
        keys.withColumn("within", F.max(full).over(earlier)).where("status = 304").join(carried, ["page", "bucket"])
        .select("record_id", F.coalesce("within", "before")["record_id"].alias("original_id"))
    )
    originals = captures.where("status = 200").select(F.col("record_id").alias("original_id"), F.col("headers").alias("_old"), F.col("body").alias("_body"))
    revisits = captures.where("status = 304").select("record_id", "url", "captured_at", F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("_new"))
    joined = revisits.join(matched, "record_id", "left").join(originals, "original_id", "left")
    old, new = F.coalesce("_old", F.create_map().cast("map<string,string>")), F.col("_new")
    outcome = F.when(F.col("original_id").isNull(), "missing").when(_validators_agree(old, new), "resolved").otherwise("changed")
    updates = F.map_filter(new, lambda k, v: k.isin(UPDATED_HEADERS))
    kept = F.map_filter(old, lambda k, v: ~F.map_contains_key(updates, k))
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "original_id", "outcome",
        F.when(F.col("outcome") == "resolved", F.map_concat(kept, updates)).otherwise(new).alias("headers"),
        F.when(F.col("outcome") == "resolved", F.col("_body")).alias("body"),
    )
