"""Filter page captures by URL lists whose entries come and go over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.lookup import small_side

MAX_BROADCAST_ROWS = 1_000_000
# User and port are left out of the host, query and fragment out of the path.
URL = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)"


def _host(url: Column) -> Column:
    host = F.lower(F.regexp_extract(url, URL, 1))
    return F.regexp_replace(F.regexp_replace(host, r"\.+$", ""), r"^www\.", "")


def lookup_keys(url: Column) -> Column:
    """Every list entry that would cover a URL: its host, the parent domains, and each leading path of the host."""
    labels = F.split(_host(url), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    parts = F.filter(F.split(F.regexp_extract(url, URL, 2), "/"), lambda p: p != "")
    paths = F.transform(parts, lambda _, i: F.concat(_host(url), F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i + 1), "/")))
    return F.when(_host(url) != "", F.array_distinct(F.concat(domains, paths)))


def _entry_key(entry: Column) -> Column:
    """A list entry as `lookup_keys` would spell it: without `www.` and closing slashes."""
    return F.regexp_replace(F.lower(F.trim(entry)), r"^www\.|/+$", "")


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(entry, list, valid_from, valid_until) from dated list changes (entry, list, action, changed_at).

    An entry holds from an `add` until the next `remove`, or for good (null). A
    repeated `add` or `remove` changes nothing. Of changes at the same time the
    `remove` counts last. Changes with a null in any column are ignored.
    """
    changes = changes.select("entry", "list", "action", "changed_at").dropna().where(F.col("action").isin("add", "remove")).distinct()
    order = Window.partitionBy("list", "entry").orderBy("changed_at", "action")
    turns = changes.withColumn("before", F.lag("action").over(order)).where(
        (F.col("action") != F.coalesce("before", F.lit("remove"))))
    turns = turns.withColumn("valid_until", F.lead("changed_at").over(order)).where("action = 'add'")
    return turns.select("entry", "list", F.col("changed_at").alias("valid_from"), "valid_until").where(
        "valid_until is null or valid_until > valid_from")


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge every capture by the list entries that were active when it was fetched.

    `captures` has capture_id, url and fetched_at. An entry is a domain, which also covers its
    subdomains, or a host with a leading path. Returns capture_id, url, fetched_at, blocked, and
    the lists and entries that block it, sorted. A null or unreadable url or a null time is never
    blocked. One row per distinct input row: repeated rows return once. Each entry's
    intervals travel as one list, so neither a busy host nor an entry that changed often
    multiplies rows.
    """
    intervals = validity_intervals(changes).groupBy(_entry_key(F.col("entry")).alias("key")).agg(
        F.collect_list(F.struct("entry", "list", "valid_from", "valid_until")).alias("intervals"))
    captures = captures.select("capture_id", "url", "fetched_at")
    keys = captures.select("capture_id", "url", "fetched_at", F.explode_outer(lookup_keys(F.col("url"))).alias("key"))
    found = keys.withColumn("key", F.lower("key")).join(small_side(intervals, MAX_BROADCAST_ROWS), "key", "left")
    at = F.col("fetched_at")
    active = F.filter("intervals", lambda i: (i["valid_from"] <= at) & (i["valid_until"].isNull() | (at < i["valid_until"])))
    found = found.withColumn("active", F.coalesce(active, F.array().cast(found.schema["intervals"].dataType)))
    rows = found.groupBy("capture_id", "url", "fetched_at").agg(F.flatten(F.collect_list("active")).alias("active"))
    return rows.select(
        "capture_id", "url", "fetched_at", (F.size("active") > 0).alias("blocked"),
        F.array_sort(F.array_distinct(F.transform("active", lambda i: i["list"]))).alias("lists"),
        F.array_sort(F.array_distinct(F.transform("active", lambda i: i["entry"]))).alias("entries"))
