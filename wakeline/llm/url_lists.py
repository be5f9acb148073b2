"""URL filters with dated lists: was a page listed when it was fetched?

Lists change: entries are added and removed on given days. The changes of an
entry become validity intervals, and every capture is joined as of its own day
with the entries for its host, the domains above it and the paths below it.
Captures and intervals meet on the entry's key; captures of a busy host are
dealt into parts, and the small interval table is copied to each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 16


def normal_url(url: Column) -> Column:
    """Host in lower case and path, without scheme, user, port, query and fragment."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|^//", ""), r"[?#].*$", "")
    host = F.regexp_replace(F.regexp_replace(F.substring_index(bare, "/", 1), r"^.*@", ""), r":\d*$", "")
    path = F.when(F.instr(bare, "/") > 0, F.regexp_replace(F.regexp_replace(bare, r"^[^/]*", ""), r"/+$", "")).otherwise("")
    return F.concat(F.regexp_replace(F.lower(host), r"\.$", ""), path)


def entry_keys(url: Column) -> Column:
    """Every entry that would list a URL: its host, the domains above, and each leading path."""
    labels = F.split(F.substring_index(url, "/", 1), r"\.")
    steps = F.split(url, "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def validity(changes: DataFrame) -> DataFrame:
    """Rows (entry, valid_from, valid_to) from rows (entry, day, listed).

    An interval ends before ``valid_to``, which is null while the entry stands.
    Of several changes on one day an addition wins. Incomplete rows are ignored.
    """
    days = (changes.select(normal_url(F.col("entry")).alias("entry"), F.col("day").cast("date").alias("day"), "listed")
            .dropna().filter("entry <> ''").groupBy("entry", "day").agg(F.max("listed").alias("listed")))
    later = F.lead("day").over(Window.partitionBy("entry").orderBy("day"))
    return days.withColumn("valid_to", later).filter("listed").select("entry", F.col("day").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, changes: DataFrame, capture_id: str = "page_id", url: str = "url",
                    fetched: str = "fetched_at") -> DataFrame:
    """Rows (capture_id, listed, entry, valid_from), one per capture id.

    ``entry`` is the longest entry active on the day of the fetch, then the
    first by name. Captures without URL or time match nothing.
    """
    intervals = validity(changes).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    asked = (captures.select(F.col(capture_id).alias("capture_id"), F.col(fetched).cast("date").alias("day"), normal_url(F.col(url)).alias("url"))
             .withColumn("part", F.pmod(F.hash("capture_id"), F.lit(PARTS)))
             .select("capture_id", "day", "part", F.explode_outer(entry_keys(F.col("url"))).alias("key")))
    active = ((asked["key"] == intervals["entry"]) & (asked["part"] == intervals["part"]) & (asked["day"] >= intervals["valid_from"])
              & (intervals["valid_to"].isNull() | (asked["day"] < intervals["valid_to"])))
    hit = F.when(F.col("entry").isNotNull(), F.struct((-F.length("entry")).alias("size"), "entry", "valid_from"))
    return (asked.join(intervals, active, "left").groupBy("capture_id").agg(F.min(hit).alias("hit"))
            .select("capture_id", F.col("hit").isNotNull().alias("listed"), "hit.entry", "hit.valid_from"))
