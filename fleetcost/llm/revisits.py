"""Resolves "not modified" captures of a web archive to the page that they confirm.

A crawler that asks again for an unchanged page gets an answer without content (status 304). To use
the capture, it is joined to the latest earlier full response for the same canonical URL. The
validators that both carry must agree, and the headers that such an answer may renew replace the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 answer may renew; those that describe the stored content stay.
RENEWABLE = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
# Query parameters that say where a visitor came from, not what the page is.
TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"
SPAN_SECONDS = 86_400  # captures of one URL are ordered within spans of this length


def canonical_url(url: Column) -> Column:
    """Host in lower case and without "www.", default port, scheme, fragment, tracking parameters and closing slash."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i)https?://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    parameters = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&"))).otherwise(""))


def _agree(a: str, b: str) -> Column:
    """True unless both captures carry the validator and the values differ."""
    return F.coalesce(F.col(a) == F.col(b), F.lit(True))


def resolve_revisits(captures: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """One row per 304 capture with the response that holds its content.

    ``captures``: record_id (unique), url, captured_at (seconds), status, payload_digest, etag,
    last_modified, and headers (map with names in lower case). Returns record_id, canonical_url, captured_at, ``refers_to`` (a
    record_id), ``outcome`` and ``headers``. The outcome is "resolved"; "changed" if a validator differs, which leaves
    ``refers_to`` null; or "unknown" if there is no earlier response, no URL or no time. Of responses captured in the same
    second the one with the largest id counts, and it counts as earlier than a 304 of that second.

    A URL that a large part of all captures belongs to is split by time: the latest response is
    sought within a span first, then taken over from the last span that has one.
    """
    full = F.col("status") == 200
    rows = captures.where("status IN (200, 304)").select(
        "record_id", canonical_url(F.col("url")).alias("page"), F.col("captured_at").cast("long").alias("at"), full.alias("full"),
        F.floor(F.col("captured_at") / span_seconds).alias("span"))
    response = F.when(F.col("full"), F.struct("at", "record_id"))
    inside = Window.partitionBy("page", "span").orderBy("at", F.desc("full"), "record_id")
    latest = rows.where("page IS NOT NULL AND at IS NOT NULL").withColumn("inside", F.last(response, ignorenulls=True).over(inside)).where("NOT full")
    by_span = rows.where("page IS NOT NULL").groupBy("page", "span").agg(F.max(response).alias("last"))
    before = by_span.select("page", "span", F.last("last", ignorenulls=True).over(
        Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    found = latest.join(before, ["page", "span"]).select("record_id", F.coalesce("inside", "carried")["record_id"].alias("response_id"))

    old = captures.where(full).select(F.col("record_id").alias("response_id"), F.col("payload_digest").alias("old_digest"),
                                      F.col("etag").alias("old_etag"), F.col("last_modified").alias("old_modified"), F.col("headers").alias("old_headers"))
    joined = captures.where("status = 304").join(found, "record_id", "left").join(old, "response_id", "left")
    same = _agree("payload_digest", "old_digest") & _agree("etag", "old_etag") & _agree("last_modified", "old_modified")
    outcome = F.when(F.col("response_id").isNull(), "unknown").when(same, "resolved").otherwise("changed")
    none = F.create_map().cast("map<string,string>")
    renewed = F.map_filter(F.coalesce("headers", none), lambda k, _: k.isin(RENEWABLE))
    kept = F.map_filter(F.coalesce("old_headers", none), lambda k, _: ~F.array_contains(F.map_keys(renewed), k))
    return joined.select("record_id", canonical_url(F.col("url")).alias("canonical_url"), "captured_at",
                         F.when(outcome == "resolved", F.col("response_id")).alias("refers_to"), outcome.alias("outcome"),
                         F.when(outcome == "resolved", F.map_concat(kept, renewed)).otherwise(F.coalesce("headers", none)).alias("headers"))
