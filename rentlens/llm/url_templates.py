"""Blocking web addresses by rules and by what is known of similar addresses.

Per host, paths form a tree of segments. Segments that vary (they hold digits) become
wildcards. Branches of one node are merged too, when they go on alike and their shares of
blocked addresses differ by no more than chance. A template blocks when the share among its
labelled addresses, smoothed for their number, is high enough.
Paths whose own labelled addresses are mostly blocked form a tree apart from all others,
so a path without such labels is never blocked for what lies beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import checkpointed

#: Smoothed share of blocked addresses from which a template blocks: 8 labels, if all are blocked.
PURITY = 0.9
#: Standard errors by which a branch's share may differ from that of the branches like it.
CHANCE = 1.96
#: Stands for a segment that varies, and for merged branches.
ANY, MERGED = "*", "**"
#: Starts the templates of mostly blocked paths.
BLOCKED = "!"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]], value: int) -> Column:
    """Field ``value`` (0 the action, 1 the rule) of the longest of ``rules`` that fits, or null."""
    longest = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(F.lit(None).cast("string"), *[
        F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
               F.lit((action, name + start)[value])) for action, name, start in longest])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``template`` and ``verdict`` of every address.

    ``rules`` are (action, host, path): they fit the host and its subdomains where the
    path starts alike; the longest decides. Addresses that a rule decides are the
    labelled ones from which templates learn, and a template decides all others. A null
    address has an empty host and path. Ids may repeat or be null.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).select(
        "*", matching_rule(F.col("host"), F.col("path"), rules, 1).alias("rule"),
        matching_rule(F.col("host"), F.col("path"), rules, 0).alias("action"))
    segments = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""),
                           lambda s: F.when(s.rlike("[0-9]"), ANY).otherwise(s))
    rows = rows.withColumn("shape", F.concat(F.lit("/"), F.array_join(segments, "/")))
    templates = merged_templates(rows.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.count("action").alias("labelled"),
        F.count_if(F.col("action") == "block").alias("blocked")))
    return rows.join(templates, ["host", "shape"]).select(
        "id", "host", "path", "rule", "template", F.coalesce("action", "decided").alias("verdict"))


def merged_templates(shapes: DataFrame) -> DataFrame:
    """``host``, ``shape``, its ``template`` and what that ``decided``.

    From the root down, branches are alike when the rest of their paths is mostly the
    same. Of those, each joins a common wildcard whose blocked share is within ``CHANCE``
    of the share of all of them together; one without labels joins too. Shapes whose own
    labelled addresses are mostly blocked are merged among themselves only, under
    templates that start with ``BLOCKED``, and only these can block. Branches are compared
    with sums, so the paths of a large host never come together in one task. This goes on
    until no two paths under one node have segments left; a path that is alone there keeps
    the rest as it is.
    """
    bad = 2 * F.col("blocked") > F.col("labelled")
    tree = checkpointed(shapes.select(
        "*", F.array_remove(F.split(F.substring("shape", 2, 1 << 30), "/"), "").alias("segments"),
        F.when(bad, BLOCKED).otherwise("").alias("head")))

    while not tree.filter(F.size("segments") > 0).groupBy("host", "head").count().filter("count > 1").isEmpty():
        rest = F.array_join(F.slice("segments", 2, 1 << 30), "/")
        tree = tree.withColumn("own", F.coalesce(F.get("segments", F.lit(0)), F.lit("")))
        branches = checkpointed(tree.groupBy("host", "head", "own").agg(
            F.max(F.struct("n", rest.alias("rest")))["rest"].alias("usual"),
            F.sum("labelled").alias("labels"), F.sum("blocked").alias("bad")))
        alike = branches.filter("own != ''").groupBy("host", "head", "usual").agg(
            (F.count(F.lit(1)) > 1).alias("several"), F.try_divide(F.sum("bad"), F.sum("labels")).alias("share"))
        share, labels = F.col("share"), F.col("labels")
        near = labels * F.pow(F.col("bad") / F.greatest(labels, F.lit(1)) - share, 2) <= CHANCE ** 2 * share * (1 - share)
        merged = branches.join(alike, ["host", "head", "usual"], "left").select("host", "head", "own", (
            F.col("several") & ((labels == 0) | near)).alias("merged"))
        tree = checkpointed(tree.join(merged, ["host", "head", "own"]).withColumn(
            "head", F.when(F.col("own") == "", F.col("head")).otherwise(F.concat(
                "head", F.lit("/"), F.when(F.col("merged"), MERGED).otherwise(F.col("own"))))).withColumn(
            "segments", F.slice("segments", 2, 1 << 30)).drop("own", "merged"))
    tree = tree.withColumn("head", F.concat_ws("/", "head", "segments"))
    purity = (F.sum("blocked") + 1) / (F.sum("labelled") + 2)
    decided = tree.groupBy("host", "head").agg(F.when(
        F.col("head").startswith(BLOCKED) & (purity >= PURITY), "block").otherwise("allow").alias("decided"))
    return tree.join(decided, ["host", "head"]).select("host", "shape", F.col("head").alias("template"), "decided")
