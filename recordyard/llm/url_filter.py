"""URL filtering against lists that change over time.

A block list is a log of dated entries: a domain is added, removed, added
again. The entries become intervals in which a domain is listed, and each
capture is judged by what was listed when it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)"
_LONGEST_HOST = 253  # no longer name exists, so a longer one is on no list


def url_host(url: Column) -> Column:
    """The host of a URL in lower case, without a final dot; null if it has none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("."))
    return F.when(F.length(host).between(1, _LONGEST_HOST), host)


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals from dated entries.

    ``entries`` has ``list``, ``domain``, ``at`` (a time) and ``listed``: true
    when the domain is added then, false when it is removed. The result has a
    row per interval with ``since`` and ``until`` (exclusive; null while it
    lasts). Of entries for the same time, adding wins; repeated entries change
    nothing; an entry without domain, time or kind is left out.
    """
    history = Window.partitionBy("list", "domain").orderBy("at")
    domain = F.rtrim(F.lower(F.trim("domain")), F.lit("."))
    return (entries.select("list", domain.alias("domain"), "at", "listed")
            .filter("domain != '' and at is not null and listed is not null")
            .groupBy("list", "domain", "at").agg(F.max("listed").alias("listed"))
            .withColumn("before", F.lag("listed", 1, False).over(history))
            .filter("listed != before")
            .withColumn("until", F.lead("at").over(history))
            .filter("listed").select("list", "domain", F.col("at").alias("since"), "until"))


def filter_urls(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at",
                into: str = "filtered") -> DataFrame:
    """``captures`` with a column ``into``: a struct of ``host``, ``blocked`` and
    ``entries``, the (list, domain) pairs that held for the host or a domain
    above it at the time of the fetch.

    A column of that name is replaced. A capture without a host or time isn't
    blocked. Entries are looked up once per distinct host, and captures meet
    them in one join on the host, which Spark can split when a host is busy.
    """
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    kept = F.struct(*(name for name in captures.columns if name != into)).alias("capture")  # so that no name clashes
    rows = captures.select(kept, url_host(F.col(url)).alias("host"), F.col(fetched).alias("fetched"))
    known = (rows.select("host").filter("host is not null").distinct().select("host", F.explode(above).alias("domain"))
             .join(listed_intervals(entries), "domain")
             .groupBy("host").agg(F.array_sort(F.collect_list(F.struct("list", "domain", "since", "until"))).alias("known")))
    held = F.filter("known", lambda e: (e["since"] <= F.col("fetched"))
                    & (e["until"].isNull() | (F.col("fetched") < e["until"])))
    pairs = F.coalesce(F.transform(held, lambda e: F.struct(e["list"].alias("list"), e["domain"].alias("domain"))),
                       F.array().cast("array<struct<list: string, domain: string>>"))
    judged = F.struct("host", (F.size(pairs) > 0).alias("blocked"), pairs.alias("entries")).alias("judged")
    return rows.join(known, "host", "left").select("capture", judged).select("capture.*", F.col("judged").alias(into))
