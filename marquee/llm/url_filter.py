"""URL verdicts from listed rules and from a tree of path templates per host.

Paths of a host form a tree of segments. A segment stays literal if the labels below it are many, or differ
significantly from those of its parent; the others become wildcards, which leaves templates such as
``/ads/*``. Neither depends on how many urls the parent has. Templates below one parent whose labels don't differ
significantly are merged into one branch. A branch is rejected when its labelled share of bad
pages, smoothed towards that of the host and of all pages, reaches a limit. Listed rules go first.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import cut_lineage

WILDCARD = "*"


@dataclass(frozen=True)
class TemplateSettings:
    """A segment stays literal from ``many_labels`` labels on, and from ``few_labels`` on if they
    differ from its parent's. ``smoothing`` is the number of
    assumed labels at a parent's share; ``limit`` is the smoothed bad share that rejects;
    ``distance`` is the number of standard errors within which branches are alike."""

    few_labels: int = 3
    many_labels: int = 30
    smoothing: float = 10.0
    limit: float = 0.5
    distance: float = 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for null and for urls without ``://``; only ASCII letters of hosts are lower-cased."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def rule_for(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules (``host/path``) that fits a host or its parents and begins the path."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        at, slash, begin = rule.partition("/")
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(slash + begin)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def _alike(rate: Column, settings: TemplateSettings) -> Column:
    """True if the share of ``bad`` in ``n`` labels doesn't differ significantly from a rate."""
    n = F.greatest("n", F.lit(1))
    return F.abs(F.col("bad") / n - rate) <= settings.distance * F.sqrt(rate * (1 - rate) / n)


def path_templates(paths: DataFrame, settings: TemplateSettings = TemplateSettings()) -> DataFrame:
    """(host, path, parent, template) for distinct (host, path) rows with their labels (n, bad)."""
    tree = cut_lineage(paths.select("host", "path", "n", "bad", F.filter(F.split("path", "/"), lambda s: s != "").alias("parts"),
                                    F.lit("").alias("parent"), F.lit("").alias("template")))
    level = 0
    while True:
        segment = F.get("parts", F.lit(level))
        counts = tree.where(segment.isNotNull() & (F.col("n") > 0)).groupBy("host", "template", segment.alias("segment")).agg(
            F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        of_parent = cut_lineage(counts.groupBy("host", "template").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
                                .where(F.col("all_n") >= settings.few_labels))
        if of_parent.isEmpty():
            break
        rate = (F.col("all_bad") + 1) / (F.col("all_n") + 2)
        literal = counts.join(of_parent, ["host", "template"]).where(
            (F.col("n") >= settings.few_labels) & ((F.col("n") >= settings.many_labels) | ~_alike(rate, settings))).select(
            "host", "template", "segment", F.lit(True).alias("literal"))
        grown = tree.withColumn("segment", segment).join(literal, ["host", "template", "segment"], "left")
        name = F.concat("template", F.lit("/"), F.when(F.col("literal"), F.col("segment")).otherwise(WILDCARD))
        tree = cut_lineage(grown.select(
            "host", "path", "n", "bad", "parts",
            F.when(F.col("segment").isNull(), F.col("parent")).otherwise(F.col("template")).alias("parent"),
            F.when(F.col("segment").isNull(), F.col("template")).otherwise(name).alias("template")))
        level += 1
    # No segment further down has the labels to stay literal.
    left = F.size("parts") - level

    def wildcards(n: Column) -> Column:
        return F.concat("template", F.repeat(F.lit(f"/{WILDCARD}"), n))

    return tree.select("host", "path", F.when(left > 0, wildcards(left - 1)).otherwise(F.col("parent")).alias("parent"),
                       F.when(left > 0, wildcards(left)).otherwise(F.col("template")).alias("template"))


def template_verdicts(templates: DataFrame, labelled: DataFrame, settings: TemplateSettings = TemplateSettings()) -> DataFrame:
    """(host, template, purity, rejected) from labelled (host, path, n, bad) counts."""
    total = labelled.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("overall"))
    branches = (templates.join(labelled, ["host", "path"], "left").groupBy("host", "parent", "template")
                .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")))

    def smoothed(bad: Column, n: Column, towards: Column) -> Column:
        return (bad + settings.smoothing * towards) / (n + settings.smoothing)

    # Counts of templates: a host's hottest path is one row here.
    hosts = branches.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad")).join(F.broadcast(total))
    siblings = branches.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    rate = smoothed(F.col("all_bad"), F.col("all_n"), F.col("overall"))
    compared = branches.join(siblings, ["host", "parent"]).join(hosts, "host").withColumn(
        "branch", F.when((F.col("n") == 0) | _alike(rate, settings), WILDCARD).otherwise(F.col("template")))
    merged = compared.groupBy("host", "parent", "branch").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.first("host_n").alias("host_n"),
        F.first("host_bad").alias("host_bad"), F.first("overall").alias("overall"))
    purity = smoothed(F.col("bad"), F.col("n"), smoothed(F.col("host_bad"), F.col("host_n"), F.col("overall")))
    judged = merged.select("host", "parent", "branch", purity.alias("purity"))
    return compared.select("host", "parent", "branch", "template").join(judged, ["host", "parent", "branch"]).select(
        "host", "template", "purity", (F.col("purity") >= settings.limit).alias("rejected"))


def judge_urls(pages: DataFrame, labels: DataFrame, block: Sequence[str], allow: Sequence[str],
               settings: TemplateSettings = TemplateSettings()) -> DataFrame:
    """(page_id, host, path, rule, template, purity, verdict) for every row of ``pages`` (page_id, url).

    ``labels`` holds (page_id, bad); pages labelled twice count as bad if any label says so. Rules
    are written ``host/path``. A host without labels takes the share of all pages. Repeated
    pages get equal rows; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = cut_lineage(pages.select("page_id", host.alias("host"), path.alias("path")))
    bad = labels.groupBy("page_id").agg(F.max(F.col("bad").cast("long")).alias("bad"))
    labelled = urls.join(bad, "page_id").groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    paths = urls.select("host", "path").distinct().join(labelled, ["host", "path"], "left").na.fill(0, ["n", "bad"])
    templates = path_templates(paths, settings)
    verdicts = templates.join(template_verdicts(templates, labelled, settings), ["host", "template"]).drop("parent")
    rule = rule_for(F.col("host"), F.col("path"), [*block, *allow])
    return urls.join(verdicts, ["host", "path"]).withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", "template", "purity",
        F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow")
        .when(F.col("rejected"), "block").otherwise("allow").alias("verdict"))
