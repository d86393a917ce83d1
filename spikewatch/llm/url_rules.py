"""Allowing and blocking URLs: given rules first, then learned path templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_PURITY = 0.5


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path, such as ``net/es/``) that fits, or null.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    def fits(rule: str) -> Column:
        own, slash, start = rule.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)

    longest = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest]) if longest else F.lit(None).cast("string")


def general(segment: Column) -> Column:
    """A path segment with each run of digits as one ``*``; long mixed ids are ``*`` as a whole."""
    wild = F.regexp_replace(segment, r"[0-9]+", "*")
    return F.when((F.length(segment) >= 16) & segment.rlike("[0-9]"), F.lit("*")).otherwise(wild)


def template_tree(paths: DataFrame) -> DataFrame:
    """``host, template`` and ``purity``, the share of allowed URLs, of the templates that labelled URLs tell something about.

    ``paths`` has one row for each host and template, with the number of its labelled URLs
    (``n``) and of the allowed ones (``allowed``). Each host's templates form a tree, a level
    for each segment. Sibling branches that labelled URLs show to be alike, all of them
    blocked or all allowed, are merged into one. The purity of the node where a template ends
    is smoothed by that of its parent, which counts like one more URL. A template with a
    branch that no labelled URL has is left out.
    """
    segments = F.split("template", "/")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(segments)), lambda k: F.array_join(F.slice(segments, 1, k), "/"))
    steps = paths.select("host", "template", "n", "allowed", F.posexplode(prefixes).alias("depth", "prefix"))
    nodes = steps.groupBy("host", "prefix").agg((F.sum("allowed") / F.nullif(F.sum("n"), F.lit(0))).alias("share"))
    branch = F.when(F.col("share") == 0, "blocked/").when(F.col("share") == 1, "allowed/").otherwise(
        F.element_at(F.split("prefix", "/"), -1))
    walked = (steps.join(nodes, ["host", "prefix"]).groupBy("host", "template", "n", "allowed")
              .agg(F.array_sort(F.collect_list(F.struct("depth", "share", branch.alias("branch")))).alias("way"))
              .where(~F.exists("way", lambda step: step["share"].isNull()))
              .select("host", "template", "n", "allowed", F.col("way.branch").alias("node"),
                      F.get("way", F.greatest(F.size("way") - 2, F.lit(0)))["share"].alias("parent")))
    ends = (walked.groupBy("host", "node").agg(F.sum("n").alias("n"), F.sum("allowed").alias("allowed"),
                                               F.avg(F.when(F.col("n") > 0, F.col("parent"))).alias("parent"))
            .where("n > 0").select("host", "node", ((F.col("allowed") + F.col("parent")) / (F.col("n") + 1)).alias("purity")))
    return walked.select("host", "template", "node").join(ends, ["host", "node"]).select("host", "template", "purity")


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``template`` and ``verdict`` for every page.

    ``rules`` gives each rule (see :func:`rule_for`) its verdict, allow or
    block. The URLs that a rule fits are the labelled ones. Any other URL is judged by the node of
    its host's :func:`template_tree` at which its whole path ends: it is blocked if less than half of
    the labelled URLs there are allowed. Without such URLs nothing speaks against it, and it is allowed.

    A URL that is null or has no ``://`` has an empty host and path. Pages are
    judged one by one, so repeated rows get equal verdicts. An empty table
    gives an empty table. Other columns are not used.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    allow = [rule for rule, verdict in rules.items() if verdict == "allow"]
    parsed = (pages.select(F.col(f"`{key}`"), host_of(F.col(f"`{url}`")).alias("host"),
                           path_of(F.col(f"`{url}`")).alias("path"))
              .withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
              .withColumn("template", F.array_join(F.transform(segments, general), "/")))
    labelled = F.col("rule").isNotNull()
    judged = template_tree(parsed.groupBy("host", "template").agg(
        F.count("rule").alias("n"), F.count(F.when(labelled & F.col("rule").isin(allow), 1)).alias("allowed")))
    learned = F.when(F.coalesce("purity", F.lit(1.0)) >= LEAST_PURITY, "allow").otherwise("block")
    given = F.when(F.col("rule").isin(allow), "allow").when(labelled, "block")
    return (parsed.join(judged, ["host", "template"], "left")
            .select(F.col(f"`{key}`"), "host", "path", "rule", "template", F.coalesce(given, learned).alias("verdict")))
