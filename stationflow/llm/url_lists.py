"""Filter captured URLs by dated lists: each capture meets the list of its own day.

A list records when a domain was listed and when it was taken off again.  The
records of a domain become validity intervals.  A domain covers its subdomains,
so every distinct host is matched once with the intervals of all domains above
it; each capture then looks up, as of its fetch time, which of them are active.

Captures without a URL, host or fetch time match nothing and are allowed.  When a
domain has several records for one moment, listing wins.  Records without domain
or time are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]+)"


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL; null if it has none."""
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(".")), F.lit(""))


def validity(records: DataFrame) -> DataFrame:
    """Intervals in which a domain is listed, from records of ``domain, changed_at, listed, reason``."""
    records = records.filter(F.col("domain").isNotNull() & F.col("changed_at").isNotNull()).groupBy(
        F.lower("domain").alias("domain"), "changed_at").agg(
        F.bool_or(F.coalesce("listed", F.lit(False))).alias("listed"), F.min(F.when(F.col("listed"), F.col("reason"))).alias("reason"))
    later = F.lead("changed_at").over(Window.partitionBy("domain").orderBy("changed_at"))
    return records.withColumn("valid_to", later).filter("listed").select(
        "domain", F.col("changed_at").alias("valid_from"), "valid_to", "reason")


def judge_captures(captures: DataFrame, records: DataFrame) -> DataFrame:
    """``captures`` (with ``url, fetched_at``) and whether each was ``allowed`` when it was fetched.

    ``listed_domain``, ``listed_from`` and ``reason`` come from the most specific
    active entry.
    """
    captures = captures.drop("host", "allowed", "listed_domain", "listed_from", "reason").withColumn("host", host_of(F.col("url")))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = captures.select("host").filter("host is not null").distinct().withColumn("domain", F.explode(above))
    entry = F.struct((-F.length("domain")).alias("order"), "valid_from", "valid_to", "domain", "reason")
    # one row a host; its list is as long as its domains have dated changes
    listed = hosts.join(validity(records), "domain").groupBy("host").agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    active = F.filter("_entries", lambda e: (e["valid_from"] <= F.col("fetched_at")) & (
        e["valid_to"].isNull() | (e["valid_to"] > F.col("fetched_at"))))
    return captures.join(listed, "host", "left").withColumn("_hit", F.get(active, F.lit(0))).withColumns({
        "allowed": F.col("_hit").isNull(), "listed_domain": F.col("_hit.domain"), "listed_from": F.col("_hit.valid_from"), "reason": F.col("_hit.reason"),
    }).drop("_entries", "_hit")
