"""Resolves "not modified" records of a web archive to the response they repeat.

A crawler that gets status 304 stores a record without content.  Its content is that of
the latest earlier full response of the same page.  The operator finds that response with
an as-of join by canonical URL, checks that the validators (entity tag, else modification
date) agree, and updates the stored headers with those that a 304 response may change.

A page can be fetched very often, so time is cut into ``PERIODS`` of about equally many records.  The latest full response
is looked for within a page's period first; each period also hands its last one on to the
following ones.  No task therefore needs all records of a page.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.common import stored

PERIODS = 128
#: Headers that a 304 response may update in the stored response.
UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """A URL without scheme, user, default port, fragment and last slash, its host in lower case."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    port = F.regexp_extract(url, r"^[^/]*//[^/?#]*?(:[0-9]+)(?:[/?#]|$)", 1)
    rest = F.regexp_replace(F.regexp_extract(url, r"^[^/]*//[^/?#]*([^#]*)", 1), r"/+(?=\?|$)", "")
    return F.when(host == "", url).otherwise(F.concat(host, F.when(port.isin("", ":80", ":443"), "").otherwise(port), rest))


def _lower_keys(headers: Column) -> Column:
    """Headers with lower-case names; the last of equal names counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.map_from_entries(F.filter(named, lambda e, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda x: x["key"] == e["key"])))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for each record with status 304.

    ``captures`` has record_id, url, captured_at (timestamp), status and headers
    (map<string,string>).  Full responses have status 200.  Of records at the same time, the one
    with the smaller id is earlier.  Returns record_id, url (canonical), captured_at,
    original_id, outcome and the merged headers.  The outcome is ``resolved``,
    ``validators differ`` or ``no earlier response``; only resolved records have an
    original and merged headers.  Records with a null URL or time have no earlier response,
    and still give a row each.
    """
    rows = captures.select("record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "status", _lower_keys(F.col("headers")).alias("headers"))
    at = F.col("captured_at").cast("double")
    shares = [i / PERIODS for i in range(1, PERIODS)]
    bounds = rows.agg(F.percentile_approx(at, shares, 10 * PERIODS)).first()[0] or []
    cut = Bucketizer(splits=[-math.inf, *(sorted(set(bounds)) or [0.0]), math.inf], inputCol="at", outputCol="period", handleInvalid="keep")
    rows = cut.transform(rows.withColumn("at", F.coalesce(at, F.lit(math.nan)))).drop("at")
    usable = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    full = F.when(usable & (F.col("status") == 200), F.struct("captured_at", "record_id", "headers"))
    # Records without a URL meet nothing; their id spreads them.
    page = F.coalesce("url", F.concat(F.lit("\n"), F.col("record_id").cast("string")), F.lit("\n"))
    rows = stored(rows.withColumn("page", page), "captures")

    earlier = Window.partitionBy("page", "period").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    periods = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    order = F.when(full.isNotNull(), F.struct("captured_at", "record_id"))
    handed = rows.groupBy("page", "period").agg(F.max_by(full, order).alias("latest"))
    handed = handed.select("page", "period", F.last("latest", ignorenulls=True).over(periods).alias("before"))
    revisits = rows.withColumn("own", F.last(full, ignorenulls=True).over(earlier)).where("status = 304")
    found = revisits.join(stored(handed, "handed-on"), ["page", "period"]).withColumn("original", F.when(usable, F.coalesce("own", "before")))

    # A weak tag, W/"x", stands for the same content as "x".
    tag, was_tag = (F.regexp_replace(F.col(name)["etag"], "^W/", "") for name in ("headers", "original.headers"))
    date, was_date = F.col("headers")["last-modified"], F.col("original.headers")["last-modified"]
    differ = F.coalesce(tag != was_tag, F.when(tag.isNull() | was_tag.isNull(), date != was_date), F.lit(False))
    outcome = F.when(F.col("original").isNull(), "no earlier response").when(differ, "validators differ").otherwise("resolved")
    updates = F.map_filter("headers", lambda name, _: name.isin(*UPDATED))
    kept = F.map_filter("original.headers", lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        F.when(resolved, F.col("original.record_id")).alias("original_id"),
        "outcome",
        F.when(resolved, F.map_concat(kept, updates)).alias("headers"),
    )
