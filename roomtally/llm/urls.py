"""Allow and block decisions for page addresses by listed hosts and paths.

A listed address covers its host, all subdomains and every path that starts with
its own. The addresses a page could be listed under are few: its host's suffixes
with its path's beginnings. A blocked Bloom filter of the list passes the
possible hits, and an exact hash join removes the false ones.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.bloom import blocks_for, build_filter, might_contain

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """Path after the host up to a query or fragment; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def judge_pages(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Per page ``page_id, host, path, rule, verdict``.

    ``pages`` has ``page_id`` and ``url``, ``rules`` has ``host``, ``path`` and
    ``verdict``; other columns are ignored. The longest rule that covers a page
    wins (of equally long ones the first by text); a page that none covers gets
    a null rule and the default verdict. Repeated pages and null ids give a row
    each; a null address has an empty host and path. With no rules every page
    gets the default.

    Decisions are made once per distinct host and path, so an address that many
    pages share costs one decision; joining them back leaves its pages to
    adaptive execution's splitting of skewed partitions.
    """
    size = rules.agg(
        F.count("*").alias("rules"),
        F.max(F.size(F.split("host", r"\."))).alias("labels"),
        F.sort_array(F.collect_set(F.length("path"))).alias("lengths"),
    ).first()
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if not size.rules:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    labels = F.split("host", r"\.")
    counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(size.labels)))
    suffixes = F.transform(counts, lambda n: F.array_join(F.slice(labels, -n, n), "."))
    listed = rules.select(
        F.concat("host", "path").alias("rule"), F.col("verdict"), F.concat_ws("\n", "host", "path").alias("key")
    )
    blocks = blocks_for(size.rules)
    places = (
        parts.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"))
        .select("host", "path", "suffix", F.explode(F.array(*map(F.lit, size.lengths))).alias("length"))
        .where(F.length("path") >= F.col("length"))
        .select("host", "path", F.concat_ws("\n", "suffix", F.expr("left(path, length)")).alias("key"))
    )
    possible = places.where(might_contain(build_filter(listed, "key", blocks), F.col("key"), blocks))
    longest = F.min(F.struct((-F.length("rule")).alias("order"), "rule", "verdict")).alias("best")
    judged = possible.join(listed, "key").groupBy("host", "path").agg(longest)
    return parts.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
