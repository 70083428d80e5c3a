"""URL filters with dated lists: each capture is judged by the entries in force when it was fetched.

A list is a log of dated entries: from ``listed_at`` on, ``rule`` is on or off
the list. Rules are a domain (``example.com``, with all its subdomains) or a
host with the beginning of a path (``example.com/ads``). Per list and rule the
log becomes intervals of validity, and a capture meets the interval that holds
its fetch time, for every rule its URL falls under.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careops.session import materialize


def _parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case without user, port and final dot; path without query, fragment and final slash."""
    rest = F.regexp_replace(F.trim(url), r"^([A-Za-z][A-Za-z0-9+.-]*:)?//|^(?=[^/])", "")
    host = F.regexp_replace(F.regexp_extract(rest, r"^(?:[^/?#@]*@)?([^/?#:]*)", 1), r"\.+$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1), "/+$", "")
    return F.lower(host), path


def intervals(entries: DataFrame) -> DataFrame:
    """(list, rule, since, until): when each rule was on each list; ``until`` is null where it still is.

    ``entries`` has list, rule, listed_at and active. Of entries of one rule
    and time, one that takes the rule off the list wins. Null values of any
    column void the entry. Repeated entries change nothing.
    """
    host, path = _parts(F.col("rule"))
    log = (entries.select("list", F.concat(host, path).alias("rule"), F.col("listed_at").alias("since"), "active").dropna()
           .where("rule <> ''").groupBy("list", "rule", "since").agg(F.min("active").alias("active")))
    after = F.lead("since").over(Window.partitionBy("list", "rule").orderBy("since"))
    return log.withColumn("until", after).where("active").drop("active")


def filter_urls(captures: DataFrame, entries: DataFrame, id: str = "page_id", url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """One row per capture: id, url, fetched_at, ``allowed`` and ``hits`` (list, rule, since) in force at the fetch.

    A capture without a URL or a fetch time falls under no rule and is allowed.
    Repeated captures each have their row; other columns are left out.
    """
    known = captures.select(F.col(f"`{id}`").alias("id"), F.col(f"`{url}`").alias("url"), F.col(f"`{fetched_at}`").alias("fetched_at"))
    host, path = _parts(F.col("url"))
    # written first, so that Spark sees the size of the lists and can split the captures of a large host
    valid = materialize(intervals(entries))
    # a URL is cut no deeper than the deepest rule, however many folders it has
    most = valid.agg(F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))), F.max(F.size(F.split("rule", "/")))).first()
    labels, steps = F.split("host", r"\."), F.split("path", "/")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most[0] or 1))), lambda i: F.array_join(F.slice(labels, -i, i), "."))
    folders = F.transform(F.sequence(F.lit(1), F.least(F.size(steps), F.lit(most[1] or 1))), lambda i: F.concat("host", F.array_join(F.slice(steps, 1, i), "/")))
    keys = (known.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
            .withColumns({"host": host, "path": path}).select("url", "fetched_at", F.explode(F.array_distinct(F.concat(domains, folders))).alias("rule")))
    hits = (keys.join(valid, "rule").where("since <= fetched_at and (until is null or fetched_at < until)")
            .groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set(F.struct("list", "rule", "since"))).alias("hits")))
    return known.join(hits, ["url", "fetched_at"], "left").select(
        "id", "url", "fetched_at", F.col("hits").isNull().alias("allowed"), F.coalesce("hits", F.array().cast(hits.schema["hits"].dataType)).alias("hits"))
