"""Filter pages by url: listed rules first, association rules mined from their verdicts for the rest.

Frequent-pattern growth finds combinations of url tokens that go with one
verdict. Rules that are not confident enough, or no more confident than a
shorter rule, are pruned. The others are matched through an inverted index from
token to rule.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.session import materialize

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """The host, A-Z lower-cased; empty for a null url or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    """The path, up to a query or fragment; empty like the host."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits: its host or a subdomain of it, and the start of the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a url: the labels of its host, and the parts of its path with digits as one sign."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(F.regexp_replace(F.lower(path), "[0-9]+", "#"), "/"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, parts), lambda x: F.length(x) > 5)))


def mine(labelled: DataFrame, support: float = 0.005, confidence: float = 0.8) -> DataFrame:
    """Association rules from (tokens, verdict) to a verdict: rule_id, tokens, verdict, confidence, support.

    Few urls have more than a dozen tokens, so at most some thousands of
    combinations reach the support, however many urls there are.
    """
    rows = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(rows)
    rules = model.associationRules.where(
        F.col("consequent")[0].startswith("=") & ~F.exists("antecedent", lambda x: x.startswith("=")))
    rules = materialize(rules.select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 2, 99).alias("verdict"),
        "confidence", "support"), "url-rules")
    # A rule must be more confident than each that lacks one of its tokens.
    shorter = rules.select(F.col("tokens").alias("whole"), "verdict", F.col("confidence").alias("own"), F.explode("tokens").alias("t")).select(
        "whole", "verdict", "own", F.array_remove("whole", F.col("t")).alias("tokens"))
    idle = shorter.join(rules.select("tokens", "verdict", "confidence"), ["tokens", "verdict"]).where("confidence >= own")
    left = rules.join(idle.select(F.col("whole").alias("tokens"), "verdict"), ["tokens", "verdict"], "left_anti")
    return materialize(left.withColumn("rule_id", F.xxhash64("tokens", "verdict")), "url-rules")


def match(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The most confident rule for each distinct set in ``tokens``; sets that no rule fits are left out."""
    index = rules.select("rule_id", F.size("tokens").alias("needed"), "verdict", "confidence", "support",
                         F.explode("tokens").alias("token"))
    hits = token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token").groupBy(
        "tokens", "rule_id").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("needed", "verdict", "confidence", "support")))
    rank = F.struct("confidence", "support", "needed", "verdict")
    return hits.where("n = needed").groupBy("tokens").agg(F.max(rank).alias("best")).select(
        "tokens", F.col("best.verdict").alias("mined"), F.col("best.confidence").alias("confidence"))


def judge(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """Judge every page by its url.

    ``rules`` maps ``host/path`` to a verdict. Pages that a listed rule fits get
    its verdict, and are what the association rules learn from; the others get
    the verdict of the most confident mined rule, or ``default`` if none fits.
    Returns page_id, host, path, rule (null without a listed one), verdict and
    confidence (null for listed rules and the default), one row for each row of
    ``pages``. Null urls have an empty host and path and get the default.
    """
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    parts = parts.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    told = F.create_map(*(F.lit(x) for kv in rules.items() for x in kv))
    parts = materialize(parts.withColumn("tokens", url_tokens(F.col("host"), F.col("path"))).withColumn(
        "verdict", told[F.col("rule")]), "urls")
    mined = mine(parts.where("rule is not null"))
    found = materialize(match(parts.where("rule is null").select("tokens").distinct(), mined), "url-verdicts")
    listed, rest = parts.where("rule is not null"), parts.where("rule is null").drop("verdict").join(found, "tokens", "left")
    columns = ["page_id", "host", "path", "rule", "verdict", "confidence"]
    return listed.withColumn("confidence", F.lit(None).cast("double")).select(columns).union(
        rest.withColumn("verdict", F.coalesce("mined", F.lit(default))).select(columns))
