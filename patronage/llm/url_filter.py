"""URL filters that judge each capture by the block list of its own day.

List changes become validity intervals, and each visited host looks up the
intervals that hold on the day of the visit.  Hosts are joined once a day, not
once a capture, so a host with very many captures costs as much as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of a URL with a scheme, without port, user or final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Spans of days on which a domain is listed: ``domain``, ``valid_from``, ``valid_until`` (the first day after; null: still listed).

    ``changes(domain, listed, changed_on)`` has a row for each change of the
    list.  A change holds from its day to the day before the next change of
    the domain.  If a domain is both listed and removed on one day, it counts
    as listed.  Rows with a null are ignored.
    """
    daily = changes.where("domain is not null and listed is not null and changed_on is not null").groupBy(
        F.lower(F.trim("domain")).alias("domain"), F.to_date("changed_on").alias("valid_from")
    ).agg(F.max("listed").alias("listed"))
    until = F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from"))
    return daily.withColumn("valid_until", until).where("listed").drop("listed")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures(url, fetched_at)`` with ``blocked`` and ``blocked_by``.

    A capture is blocked if its host or a domain above it was listed on the
    day it was fetched; ``blocked_by`` is the longest such domain.  Captures
    without a readable host or a fetch time are not blocked.  Every row comes
    back once, repeated rows too, with its other columns; those named like the
    two new ones are replaced.
    """
    keyed = captures.drop("blocked", "blocked_by").select(
        F.struct("*").alias("capture"), host_of(F.col("url")).alias("_host"), F.to_date("fetched_at").alias("_day")
    )
    labels = F.split("_host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    visits = keyed.where("_host is not null and _day is not null").select("_host", "_day").distinct()
    held = (F.col("_day") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("_day") < F.col("valid_until")))
    hits = visits.withColumn("domain", F.explode(above)).join(validity_intervals(changes), "domain").where(held)
    found = hits.groupBy(F.col("_host").alias("_seen"), F.col("_day").alias("_on")).agg(F.max_by("domain", F.length("domain")).alias("blocked_by"))
    joined = keyed.join(found, (F.col("_host") == F.col("_seen")) & (F.col("_day") == F.col("_on")), "left")
    return joined.select("capture.*", F.col("blocked_by").isNotNull().alias("blocked"), "blocked_by")
