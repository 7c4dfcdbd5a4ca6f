"""Filter web captures by blocklists as they stood when each page was fetched.

Lists change: a domain is added, taken off and added again.  Their dated
entries become validity intervals, and an as-of join evaluates every capture
against the entries active at its fetch time, so an old crawl is judged the
same way today as when it was made.  An entry covers a domain and all its
subdomains.  Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Host of a URL, without user name and port.  What follows it may hold any characters, as pages in use do.
HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/\\?#]*@)?(\[[^\]/\\?#]*\]|[^/\\?#:\s]*)"
#: Labels of the longest host name (253 characters), so every valid list entry is looked up.
MAX_LABELS = 127


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``domain``, ``valid_from`` and ``valid_to`` (exclusive, null while active).

    ``entries`` has ``list``, ``domain``, ``listed`` (true: added, false: taken
    off) and ``since``.  Of entries for the same moment, taking off wins.
    Repeated additions change nothing; entries with a null are ignored.
    """
    cleaned = (
        entries.select("list", F.lower(F.trim("domain")).alias("domain"), "listed", "since")
        .dropna()
        .groupBy("list", "domain", "since")
        .agg(F.min("listed").alias("listed"))
    )
    history = Window.partitionBy("list", "domain").orderBy("since")
    changes = cleaned.withColumn("before", F.lag("listed", 1, False).over(history)).where(F.col("listed") != F.col("before"))
    return (
        changes.withColumn("valid_to", F.lead("since").over(history))
        .where("listed")
        .select("list", "domain", F.col("since").alias("valid_from"), "valid_to")
    )


def filter_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``key``, ``host``, ``fetched_at``, ``blocked`` and ``lists`` (names of the lists that block) of every capture.

    A URL without a host, or a null fetch time, is blocked by nothing.  Repeated
    captures each keep a row.  Captures of one host and moment are looked up
    once, so a host with a large part of all pages costs few lookups.
    """
    host = F.nullif(F.lower(F.regexp_extract(F.col(f"`{url}`"), HOST, 1)), F.lit(""))
    pages = captures.select(F.col(f"`{key}`").alias(key), host.alias("host"), F.col(f"`{fetched}`").alias("fetched_at"))
    visits = pages.dropna(subset=["host", "fetched_at"]).select("host", "fetched_at").distinct()
    labels = F.split(F.rtrim("host", F.lit(".")), r"\.")
    depth = F.least(F.size(labels), F.lit(MAX_LABELS))
    domains = F.transform(F.sequence(F.lit(1), depth), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = (
        visits.select("host", "fetched_at", F.explode(domains).alias("domain"))
        .join(validity_intervals(entries), "domain")
        .where(active)
        .groupBy("host", "fetched_at")
        .agg(F.sort_array(F.collect_set("list")).alias("lists"))
    )
    found = pages.join(hits, ["host", "fetched_at"], "left")
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return found.select(key, "host", "fetched_at", F.col("lists").isNotNull().alias("blocked"), lists.alias("lists"))
