"""Judge urls by allow and block rules on host and path prefixes, as a sort-merge range join.

A host written with its labels reversed and a closing dot (``net.example.www.``) turns "this host
and all its subdomains" into one interval of sorted keys: from ``net.example.`` up to, not
including, ``net.example/``, as ``/`` follows ``.`` in byte order and no host holds one. Intervals
of different rule hosts are nested or apart, so a sweep over the sorted keys carries a stack of
the rules now active: every interval start and end is an event that says what the stack holds
from there on, and each url takes the stack of the last event before its key. The rules in that
stack whose path starts the url's path compete, and the longest wins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STACK = "array<struct<length:int,rule:string,path:string,verdict:string>>"


def rule_table(spark, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict) as a DataFrame with those columns."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def reversed_host(host):
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _slot(host, slots: int):
    """Hosts that share their last two labels meet in one slot."""
    return F.pmod(F.xxhash64(F.substring_index(host, ".", -2)), F.lit(slots)).cast("int")


def _events(rules: DataFrame, slots: int, copies: int) -> DataFrame:
    """(slot, copy, key, stack): what the stack holds from ``key`` on."""
    by_host = rules.groupBy("host").agg(F.collect_set(F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.concat("host", "path").alias("rule"), "path", "verdict")).alias("own"))
    labels = F.split("host", r"\.")
    above = by_host.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("outer"))
    stacks = (above.join(by_host.select(F.col("host").alias("outer"), "own"), "outer")
              .groupBy("host").agg(
                  F.flatten(F.collect_list("own")).alias("inside"),
                  F.flatten(F.collect_list(F.when(F.col("outer") != F.col("host"), F.col("own"))))
                  .alias("outside")))
    key = reversed_host(F.col("host"))
    events = stacks.select("host", F.explode(F.array(
        F.struct(key.alias("key"), F.col("inside").alias("stack")),
        F.struct(F.regexp_replace(key, r"\.$", "/").alias("key"),
                 F.col("outside").alias("stack")))).alias("e"))
    one_label = ~F.col("host").contains(".")
    every = F.sequence(F.lit(0), F.lit(slots - 1))
    return (events.select("e.*", F.explode(F.when(one_label, every).otherwise(
        F.array(_slot(F.col("host"), slots)))).alias("slot"))
        .select("slot", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
                "key", "stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow", slots: int = 64, copies: int = 16) -> DataFrame:
    """One row per row of ``pages``: id, host, path, the winning rule and the verdict.

    The host runs from after the first ``://`` to the next ``/``, ``?`` or ``#``, lower-cased in
    A-Z; the path from there to ``?`` or ``#``. A null url or one without ``://`` has both empty.
    A url that no rule fits has a null rule and the ``default`` verdict; so have all urls when
    ``rules`` is empty. Repeated rows are judged each; other columns are not read. Rules with a
    null part are ignored.

    Urls are spread over ``slots`` by the last two labels of the host, and each slot over
    ``copies`` by url and id, so a host with a third of all urls fills many tasks. A rule goes
    only to its own slot, or to all if its host is a single label; raise both numbers with the
    number of urls.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    urls = pages.select(F.col(id_col), F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER)
                        .alias("host"), F.regexp_extract(url, parts, 2).alias("path"))
    urls = urls.select(
        _slot(F.col("host"), slots).alias("slot"),
        F.pmod(F.xxhash64(id_col, "path"), F.lit(copies)).cast("int").alias("copy"),
        reversed_host(F.col("host")).alias("key"), F.lit(None).cast(STACK).alias("stack"),
        F.lit(1).alias("is_url"), F.struct(F.col(id_col), "host", "path").alias("url"))
    events = _events(rules.select("host", "path", "verdict").dropna(), slots, copies)
    sweep = (Window.partitionBy("slot", "copy").orderBy("key", "is_url")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    active = (urls.unionByName(events.withColumn("is_url", F.lit(0)), allowMissingColumns=True)
              .withColumn("active", F.last("stack", ignorenulls=True).over(sweep))
              .filter("is_url = 1"))
    best = F.array_max(F.filter("active", lambda r: F.startswith(F.col("url.path"), r["path"])))
    return (active.withColumn("best", best)
            .select(f"url.{id_col}", "url.host", "url.path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
