"""Judge web pages by their addresses: fixed rules first, then what rules say about similar paths.

Pages that a rule decides serve as labels for the others of their host.

1. Paths become templates.  A segment with a digit is a wildcard, and so is one
   that few of the host's pages have in that place.
2. The templates of a host are a tree.  Branches that leave one node side by side
   are merged if the shares of blocked and of allowed pages in them do not differ
   more than chance explains, level by level.
3. A merged template is rejected if nearly all of its labelled pages are blocked.
   Both outcomes start with a few pages to their credit, so a template needs
   several labels before it can be rejected, and one without labels never is.

Pages are counted by host and wildcard path before anything is compared, and only
rejected paths are joined back to them, so a host with most of the pages is a few
rows.  Everything is DataFrame functions.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardscope.session import job_folder

BLOCK, ALLOW = "block", "allow"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
WILDCARD = "*"

#: A segment stays in the template if this many pages and this share of the host's pages have it in its place.
LEAST_PAGES, LEAST_SHARE = 5, 0.01
#: Levels of the tree; what lies deeper counts as one more segment.
DEPTH = 8
#: How many standard errors apart two shares differ.
DIFFERENT = 2.0
#: Pages that each outcome starts with, and the share of blocked pages from which a template is rejected.
CREDIT, REJECTED = 2.0, 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to the path, in lower case, and the path; both empty without it."""
    host = F.translate(F.regexp_extract(url, ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule, written ``host/path``, that fits the columns host and path; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's.
    Of equally long rules the first in alphabetical order counts.
    """
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, path = rule.split("/", 1)
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found)


def rule_verdict(rules: Mapping[str, str]) -> Column:
    blocked = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    return F.when(F.col("rule").isin(blocked), BLOCK).when(F.col("rule").isNotNull(), ALLOW)


def wildcard_path(path: Column) -> Column:
    """The path with every segment that holds a digit as a wildcard, without empty segments."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    parts = F.transform(parts, lambda s: F.when(s.rlike("[0-9]"), WILDCARD).otherwise(s))
    deep = F.concat(F.slice(parts, 1, DEPTH), F.array(F.lit(WILDCARD)))
    return F.array_join(F.when(F.size(parts) > DEPTH, deep).otherwise(parts), "/")


def _differ(part: str) -> Column:
    """Whether the share of ``part`` in the branch differs from that in the branch before."""
    n, m = F.col("n"), F.col("before.n")
    a, b = F.col(part), F.col(f"before.{part}")
    pooled = (a + b) / (n + m)
    error = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    return F.abs(a / n - b / m) > DIFFERENT * error


def _templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to rows of (host, shape, n, ...): the segments of the shape, rare ones as wildcards."""
    hosts = paths.groupBy("host").agg(F.sum("n").alias("pages"))
    common = (paths.select("host", "n", F.posexplode(F.split("shape", "/")).alias("at", "segment"))
              .where(F.col("segment") != WILDCARD).groupBy("host", "at", "segment").agg(F.sum("n").alias("n"))
              .join(hosts, "host").where((F.col("n") >= LEAST_PAGES) & (F.col("n") >= LEAST_SHARE * F.col("pages"))))
    # At most a hundred segments a place, for the few places of the tree.
    kept = common.groupBy("host").agg(F.collect_list(F.concat_ws("/", "at", "segment")).alias("kept"))
    general = F.transform(F.split("shape", "/"), lambda s, i: F.when(
        F.array_contains("kept", F.concat_ws("/", i, s)), s).otherwise(WILDCARD))
    return paths.join(kept, "host", "left").withColumn("template", general).drop("kept")


def merged_branches(templates: DataFrame, levels: int) -> DataFrame:
    """Add ``branch`` to rows of (host, template, n, blocked, allowed), shared by templates whose branches merge."""
    rows = templates.withColumn("branch", F.lit(""))
    counts = ("n", "blocked", "allowed")
    for level in range(levels):
        segment = F.coalesce(F.get("template", level), F.lit(""))
        child = Window.partitionBy("host", "branch", "segment")
        rows = rows.withColumn("segment", segment).select(
            "host", "template", "branch", "segment", *(F.col(c).alias(f"own_{c}") for c in counts),
            *(F.sum(c).over(child).alias(c) for c in counts))
        siblings = Window.partitionBy("host", "branch").orderBy(
            F.col("blocked") / F.col("n"), F.col("allowed") / F.col("n"), "segment", "template")
        rows = rows.withColumn("before", F.lag(F.struct("segment", *counts)).over(siblings))
        apart = (F.col("segment") != F.col("before.segment")) & (_differ("blocked") | _differ("allowed"))
        number = F.sum(F.coalesce(apart.cast("int"), F.lit(0))).over(siblings)
        rows = rows.withColumn("number", number).select(
            "host", "template", F.concat_ws("/", "branch", "number").alias("branch"),
            *(F.col(f"own_{c}").alias(c) for c in counts))
    return rows


def rejected_paths(paths: DataFrame) -> DataFrame:
    """(host, shape, template, purity) of the wildcard paths whose merged template is rejected.

    ``paths`` has host, shape and the numbers of its pages: n, blocked and allowed.
    """
    folder = job_folder(paths.sparkSession, "url-templates")
    _templates(paths).write.parquet(f"{folder}/paths")
    paths = paths.sparkSession.read.parquet(f"{folder}/paths")
    templates = paths.groupBy("host", "template").agg(*(F.sum(c).alias(c) for c in ("n", "blocked", "allowed")))
    levels = paths.agg(F.coalesce(F.max(F.size("template")), F.lit(0))).first()[0]
    branch = Window.partitionBy("host", "branch")
    blocked, allowed = F.sum("blocked").over(branch), F.sum("allowed").over(branch)
    purity = (blocked + CREDIT) / (blocked + allowed + 2 * CREDIT)
    rejected = merged_branches(templates, levels).select("host", "template", purity.alias("purity")).where(
        F.col("purity") >= REJECTED)
    return paths.select("host", "shape", "template").join(rejected, ["host", "template"])


def judge_urls(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` maps ``host/path`` to ``block`` or ``allow``; ``rule`` is the one that
    decided, null where the page's template did.  A null url, or one without
    ``://``, has an empty host and path and is allowed.  Repeated rows are judged
    alike and count as several pages; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(rules))
    rows = rows.withColumn("decided", rule_verdict(rules)).withColumn("shape", wildcard_path(F.col("path")))
    folder = job_folder(pages.sparkSession, "url-paths")
    rows.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("decided") == BLOCK).alias("blocked"),
        F.count_if(F.col("decided") == ALLOW).alias("allowed")).write.parquet(folder)
    rejected = rejected_paths(pages.sparkSession.read.parquet(folder)).select("host", "shape", "purity")
    verdict = F.coalesce("decided", F.when(F.col("purity").isNotNull(), BLOCK), F.lit(ALLOW))
    return rows.join(rejected, ["host", "shape"], "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
