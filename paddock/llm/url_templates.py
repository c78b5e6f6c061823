"""Web addresses allowed or blocked by rules, and where none fits by a tree of path templates.

Each host's paths form a tree. Level by level, segments that are rare among their
siblings become a wildcard, and frequent ones whose pages are labelled alike are merged
into one branch. What is left of a path is its template. A template is rejected if too
few of its labelled pages are good, smoothed so that a handful of labels decides nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.shared import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"^[\s\S]*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to the path; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written as host and start of path, that fits; NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def counts(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("n", "good", "bad")])


def branches(tree: DataFrame, level: int, share: float) -> DataFrame:
    """The segments that stay at a level of the tree, and the branch that each is merged into.

    A segment stays if at least `share` of its parent's pages have it, so a parent has at
    most 1 / share. In order of their good pages' share, neighbours are merged unless
    they differ by more than twice the standard error; segments without labels form a branch.
    """
    segments = counts(tree.where(F.size("segments") > level).withColumn("segment", F.col("segments")[level]), "host", "template", "segment")
    parents = segments.groupBy("host", "template").agg(F.sum("n").alias("of"))
    kept = segments.where("n > 1").join(parents, ["host", "template"]).where(F.col("n") >= F.col("of") * share)
    known = F.col("good") + F.col("bad")
    siblings = Window.partitionBy("host", "template")
    order = siblings.orderBy(F.expr("try_divide(good, good + bad)").asc_nulls_last(), "segment")
    good, last = F.lag("good").over(order), F.lag(known).over(order)
    pooled = (F.col("good") + good) / (known + last)
    apart = F.abs(F.col("good") / known - good / last) > 2 * F.sqrt(pooled * (1 - pooled) * (1 / known + 1 / last))
    starts = F.when(last.isNull(), 0).when((known == 0) | (last == 0), (known != last).cast("int")).otherwise(apart.cast("int"))
    names = F.array_sort(F.collect_set("segment").over(Window.partitionBy("host", "template", "branch")))
    return (kept.withColumn("starts", starts).withColumn("branch", F.sum("starts").over(order))
            .select("host", "template", "segment", F.array_join(names, "|").alias("branch")))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url: str = "url", depth: int = 4,
               share: float = 1 / 32, least: float = 0.2) -> DataFrame:
    """Allow or block every page by its address.

    `rules` maps a host and start of a path (`example.com/en/`) to "allow" or "block". It
    fits the host and its subdomains, and the longest that fits decides. Pages that a rule
    decides also label the templates they fall under; pages without a rule are blocked if
    the smoothed share of allowed ones in their template is below `least`.

    Returns the id, host, path, rule, template, purity and verdict for every row. Digits in a
    path count as one number sign, and segments below `depth` as one wildcard. A NULL
    address, or one without `://`, has an empty host and path, and is allowed as no
    label tells against it. Repeated rows each return, and count each.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    rows = pages.select(F.col(id_column).alias("_id"), host.alias("host"), path.alias("path"))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decided)
    rows = (rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("decided", decided)
            .withColumn("segments", F.filter(F.split(F.regexp_replace("path", "[0-9]+", "#"), "/"), lambda s: s != "")))
    one = rows.select("host", "segments", F.lit(1).alias("n"), F.coalesce((F.col("decided") == "allow").cast("int"), F.lit(0)).alias("good"),
                      F.coalesce((F.col("decided") == "block").cast("int"), F.lit(0)).alias("bad"))
    tree = stage(counts(one, "host", "segments").withColumn("template", F.lit("")), "paths")
    for level in range(depth):
        merged = branches(tree, level, share)
        tree = stage(tree.withColumn("segment", F.get("segments", F.lit(level))).join(merged, ["host", "template", "segment"], "left")
                     .withColumn("template", F.when(F.col("segment").isNull(), F.col("template"))
                                 .otherwise(F.concat("template", F.lit("/"), F.coalesce("branch", F.lit("*")))))
                     .drop("segment", "branch"), "paths")
    tree = tree.withColumn("template", F.when(F.size("segments") > depth, F.concat("template", F.lit("/**"))).otherwise(F.col("template")))
    purity = counts(tree, "host", "template").select("host", "template", ((F.col("good") + 1) / (F.col("good") + F.col("bad") + 2)).alias("purity"))
    judged = tree.select("host", "segments", "template").join(purity, ["host", "template"])
    return rows.join(judged, ["host", "segments"], "left").select(
        F.col("_id").alias(id_column), "host", "path", "rule", "template", "purity",
        F.coalesce("decided", F.when(F.col("purity") < least, "block").otherwise("allow")).alias("verdict"))
