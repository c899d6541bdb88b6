"""URL filter: explicit rules first, then a tree of path templates per host.

URLs that a rule decides are the labelled ones. Of each host, the tree generalises path segments level by
level: a segment value with few URLs is variable and becomes a wildcard; values with similar labelled
purity (the smoothed share of blocked URLs) are merged into one branch. A branch with few URLs ends in a wildcard, any
other goes on to the next level, as deep as its paths are. A template is rejected if its own
purity, smoothed by that of the same path on all hosts, is high.

All statistics are sums, which Spark combines before it shuffles, so a host may hold most URLs.
"""

from __future__ import annotations

import functools
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm.common import staged, table

#: Host and path, and what happens to URLs that fit.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: URLs a segment value needs to count as fixed, and a branch to go on to the next level.
FIXED = 20
#: Branches whose purity falls into the same of this many bands are merged.
BANDS = 4
#: How many URLs the prior counts as.
PRIOR = 10.0
#: Templates of at least this purity are rejected.
REJECT = 0.8

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Both empty if the URL is null or has no ``://``."""
    part = [F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(part[0], _UPPER, _UPPER.lower()), part[1]


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` or a domain above it and starts ``path``; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last one asked about wins
        host, slash, path = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _purity(blocked: Column, labelled: Column, prior: Column) -> Column:
    return (blocked + PRIOR * prior) / (labelled + PRIOR)


def _sums() -> list[Column]:
    return [F.count("*").alias("urls"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")]


def _templates(urls: DataFrame, root: str, name: str, overall: float) -> DataFrame:
    """``urls`` with the template of their path below ``root`` as ``name``."""
    growing, done = urls.withColumn(name, F.col(root)), []
    for level in count():
        step = F.get("segments", F.lit(level))
        done.append(growing.where(step.isNull()))
        growing = growing.where(step.isNotNull()).withColumn("step", step)
        large = staged(growing.groupBy(name).agg(F.count("*").alias("urls")).where(F.col("urls") >= FIXED).select(name), "large")
        done.append(growing.join(large, name, "left_anti").withColumn(name, F.concat_ws("/", name, F.lit("*"))).drop("step"))
        if large.isEmpty():
            return functools.reduce(DataFrame.unionByName, done)
        growing = growing.join(large, name)
        branches = growing.groupBy(name, "step").agg(*_sums()).where(F.col("urls") >= FIXED)
        band = F.when(F.col("labelled") == 0, F.lit("?")).otherwise(F.round(BANDS * _purity(F.col("bad"), F.col("labelled"), F.lit(overall))).cast("int").cast("string"))
        branches = staged(branches.select(name, "step", band.alias("branch")), "branches")
        growing = growing.join(branches, [name, "step"], "left").withColumn(name, F.concat_ws("/", name, F.coalesce("branch", F.lit("*")))).drop("step", "branch")
        growing = staged(growing, "urls")


def judge(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Per page: ``page_id, host, path, rule, verdict`` and ``purity``, which is null where a rule decides.

    A URL without ``://`` has an empty host and path, fits no rule and gets the verdict of its template like
    any other. With no labelled URL at all, nothing is rejected. Repeated rows each get their row.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    urls = urls.withColumn("decided", verdict).withColumn("blocked", (F.col("decided") == "block").cast("int"))
    urls = staged(urls.withColumn("segments", F.filter(F.split("path", "/"), lambda x: x != "")).withColumn("anywhere", F.lit("")), "urls")
    total = urls.agg(*_sums()).first()
    overall = total["bad"] / total["labelled"] if total["labelled"] else 0.0
    urls = staged(_templates(_templates(urls, "host", "template", overall), "anywhere", "everywhere", overall), "templates")
    paths = urls.groupBy("everywhere").agg(*_sums()).select("everywhere", _purity(F.col("bad"), F.col("labelled"), F.lit(overall)).alias("prior"))
    own = urls.groupBy("template", "everywhere").agg(*_sums())
    rates = own.join(paths, "everywhere").select("template", "everywhere", _purity(F.col("bad"), F.col("labelled"), F.col("prior")).alias("purity"))
    found = urls.join(staged(rates, "purity"), ["template", "everywhere"])
    purity = F.when(F.col("rule").isNull(), F.col("purity"))
    says = F.coalesce("decided", F.when(F.col("purity") >= REJECT, "block").otherwise("allow"))
    return found.select("page_id", "host", "path", "rule", says.alias("verdict"), purity.alias("purity"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge(table(spark, folder, "pages"))
