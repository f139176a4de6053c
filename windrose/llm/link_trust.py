"""URL filters: rules for known sites, and trust that spreads over links for the rest.

Rules allow or block a host with its subdomains, or a part of it. Hosts without
a fitting rule are judged by their neighbours: trust flows from hosts with
allowed pages along links, and distrust flows from hosts with blocked pages
against them, each as a personalised PageRank. Subdomains are linked with the
domain above them in both directions, as they share an owner.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrose.session import new_work_dir, stage

#: Share of a host's score that goes on along its links in each pass, and the number of passes.
DAMPING, PASSES = 0.85, 20
#: Passes planned together before their result is written.
TOGETHER = 5
#: A host is blocked if distrust makes up more than this share of its trust and distrust.
DISTRUSTED = 0.5

#: The host of an absolute link in an attribute, without what follows it.
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first "://": the host, A-Z in lower case, and the path; both empty if there is no "://"."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.coalesce(F.translate(rest[0], _UPPER, _LOWER), F.lit("")), F.coalesce(rest[1], F.lit(""))


def _domains(host: str) -> Column:
    """A host and all domains above it, the top one included."""
    labels = f"split({host}, '[.]')"
    return F.expr(f"transform(sequence(1, size({labels})), i -> array_join(slice({labels}, i, size({labels})), '.'))")


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts (source, target, n): those in the pages' attributes, and subdomains with their domain.

    ``pages`` has host and html. Links within a host and the empty host don't count.
    """
    found = pages.select(
        F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target")
    )
    found = found.withColumn("target", F.translate("target", _UPPER, _LOWER)).groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    hosts = pages.select("host").union(found.select("target")).distinct()
    # Each host with the domain above it, and that one with the next, as far as a domain has a name of its own.
    up = hosts.select(_domains("host").alias("d")).select(F.expr("explode(transform(sequence(1, size(d)), i -> struct(get(d, i - 1), get(d, i)))) as pair"))
    up = up.select(F.col("pair.col1").alias("source"), F.col("pair.col2").alias("target")).where("target like '%.%'").distinct()
    both = up.union(up.select("target", "source")).withColumn("n", F.lit(1).cast("long"))
    links = found.union(both).where("source <> target and source <> '' and target <> ''")
    return links.groupBy("source", "target").agg(F.sum("n").alias("n"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Scores (kind, host, score) that ``seeds`` (kind, host, score) spread over ``links`` (kind, source, target, n).

    In every pass a host hands on DAMPING of its score, dealt by the number of links, and seeds get the rest anew. What
    a host without links would hand on is lost.
    """
    spark = seeds.sparkSession
    work = new_work_dir(spark, "spread")
    out = links.groupBy("kind", "source").agg(F.sum("n").alias("all"))
    shares = links.join(out, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (DAMPING * F.col("n") / F.col("all")).alias("share")
    )
    shares = stage(shares, f"{work}/shares")
    seeds = stage(seeds.select("kind", "host", ((1 - DAMPING) * F.col("score")).alias("score")), f"{work}/seeds")
    scores = seeds
    for i in range(1, PASSES + 1):
        moved = shares.join(scores, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("share") * F.col("score")).alias("score"))
        scores = moved.union(seeds).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if i % TOGETHER == 0 or i == PASSES:
            scores = stage(scores, f"{work}/scores-{i}")
    return scores


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Allow or block every page (page_id, url, html) by ``rules`` (verdict, host, path), else by its host's links.

    A rule fits pages of its host and all subdomains whose path starts with the rule's; of several, the longest counts.
    A page without a rule is blocked if its host gets more distrust than trust. Hosts that neither reaches are allowed,
    as are pages without a host (null or no "://"). Repeated pages are judged each.

    Returns page_id, host, path, rule (its host and path, else null), verdict, and the host's trust and distrust, 0 if it
    gets none.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    rules = spark.createDataFrame(list(rules), "verdict string, domain string, start string")
    rules = rules.select("domain", F.struct(F.length(F.concat("domain", "start")).alias("size"), "domain", "start", "verdict").alias("rule"))
    hosts = pages.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    ruled = hosts.select("host", F.explode(_domains("host")).alias("domain")).join(rules, "domain")
    ruled = ruled.groupBy("host").agg(F.sort_array(F.collect_list("rule"), asc=False).alias("rules"))
    ruled = stage(hosts.join(ruled, "host", "left"), new_work_dir(spark, "ruled-hosts"))

    def rule(of: DataFrame) -> DataFrame:
        """The longest rule that fits each row's path."""
        return of.withColumn("rule", F.expr("get(filter(rules, r -> startswith(path, r.start)), 0)"))

    judged = rule(pages.select("host", "path").join(ruled, "host")).where("rule is not null")
    seeds = judged.groupBy("host", (F.col("rule.verdict") == "block").alias("bad"), "n_pages").agg(F.count(F.lit(1)).alias("n"))
    seeds = seeds.select(F.when(F.col("bad"), "distrust").otherwise("trust").alias("kind"), "host", (F.col("n") / F.col("n_pages")).alias("score"))
    links = stage(host_links(pages), new_work_dir(spark, "host-links"))
    forth = links.select(F.lit("trust").alias("kind"), "source", "target", "n")
    back = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "n")
    scores = spread(forth.union(back), seeds)

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)

    scores = scores.groupBy("host").agg(total("trust"), total("distrust"))
    known = stage(ruled.select("host", "rules").join(scores, "host", "left"), new_work_dir(spark, "judged-hosts"))
    by_links = F.when(F.col("distrust") > DISTRUSTED * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    return rule(pages.drop("html").join(known, "host")).select(
        "page_id",
        "host",
        "path",
        F.concat("rule.domain", "rule.start").alias("rule"),
        F.coalesce("rule.verdict", by_links).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
