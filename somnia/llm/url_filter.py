"""URL verdicts from fixed rules and a labelled tree of path templates.

Only DataFrame functions.  Per host, the tree grows down to the last segment of
every path: a segment that takes too many values under its parent becomes a wildcard.
Literal branches whose labels do not differ from their siblings' are merged,
and templates with too large a smoothed share of bad pages are rejected.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnia.operators.joins import bounded_broadcast
from somnia.session import stored

# A segment is variable when its parent has more values than this and at
# least one value per so many addresses.
MOST_LITERALS = 16
ADDRESSES_PER_VALUE = 8
# Branches within so many standard errors of their siblings are merged.
SAME_WITHIN = 2.0
PRIOR_WEIGHT = 10.0
LEAST_BAD_SHARE = 0.5
WILDCARD = "*"
# A number, with or without a file ending, is variable wherever it stands.
NUMBER = r"\A[0-9]+(\.[A-Za-z0-9]+)?\z"


def url_host(url: Column) -> Column:
    """The host after the first ``://``, ASCII lower case; empty without one."""
    host = F.regexp_extract(_address(url), r"\A([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path after the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(_address(url), r"\A[^/?#]*([^?#]*)", 1)


def _address(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits; null without one.

    A rule fits its host and all subdomains when the path starts with the
    rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{prefix}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _lookup(df: DataFrame, name: str) -> DataFrame:
    """A side to join pages with: stored, so that a host with very many pages is spread over tasks at any size."""
    return bounded_broadcast(stored(df, name))


def path_templates(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` (with ``host`` and ``path``) with its ``parent`` and ``template``.

    ``template`` is the generalised path; ``parent`` is the same without its
    last literal segment, the branch that siblings share.

    A branch can hold a wildcard only at a depth where its paths have more
    than ``MOST_LITERALS`` values.  Every round goes straight to the first such
    depth of each branch, and a branch without one is finished at once, so the
    rounds do not follow the length of the paths.
    """
    named = F.filter(F.split("path", "/"), lambda s: s != "")
    parts = F.transform(named, lambda s: F.when(s.rlike(NUMBER), F.lit(WILDCARD)).otherwise(s))
    columns = [*pages.columns, "parent", "template"]
    tree = stored(pages.withColumn("parts", parts).withColumn("template", F.lit("")).withColumn("parent", F.lit("")), "page-tree")
    finished = None
    while True:
        values = tree.select("host", "template", F.posexplode("parts").alias("depth", "part")).distinct()
        wide = values.groupBy("host", "template", "depth").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MOST_LITERALS)
        wide = _lookup(wide.groupBy("host", "template").agg(F.min("depth").alias("depth")), "wide-branches")
        tree = tree.join(wide, ["host", "template"], "left")
        ahead = F.coalesce("depth", F.size("parts"))
        tree = _with_literals(tree, F.slice("parts", F.lit(1), ahead), F.slice("parts", ahead + 1, F.size("parts")))
        ends = tree.where(F.size("parts") == 0).select(columns)
        finished = ends if finished is None else finished.union(ends)
        tree = tree.where(F.size("parts") > 0).drop("depth")
        if wide.isEmpty():
            return finished
        part = F.get("parts", F.lit(0))
        values = tree.groupBy("host", "template", part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
        branches = values.groupBy("host", "template").agg(
            ((F.count(F.lit(1)) > MOST_LITERALS) & (F.count(F.lit(1)) * ADDRESSES_PER_VALUE >= F.sum("n"))).alias("variable")
        )
        tree = tree.join(_lookup(branches.where("variable"), "variable-branches"), ["host", "template"], "left")
        tree = tree.select(
            *pages.columns,
            F.when(F.col("variable"), F.col("parent")).otherwise(F.col("template")).alias("parent"),
            F.concat("template", F.lit("/"), F.when(F.col("variable"), F.lit(WILDCARD)).otherwise(part)).alias("template"),
            F.slice("parts", F.lit(2), F.size("parts")).alias("parts"),
        )
        tree = stored(tree, "page-tree")


def _with_literals(tree: DataFrame, names: Column, rest: Column) -> DataFrame:
    """Lengthen the templates by the segments ``names``, and leave ``rest`` to come."""

    def longer(segments: Column) -> Column:
        return F.concat("template", F.array_join(F.transform(segments, lambda s: F.concat(F.lit("/"), s)), ""))

    all_but_last = F.slice(names, F.lit(1), F.greatest(F.size(names) - 1, F.lit(0)))
    return tree.withColumns(
        {"parent": F.when(F.size(names) > 0, longer(all_but_last)).otherwise(F.col("parent")), "template": longer(names), "parts": rest}
    )


def template_verdicts(labelled: DataFrame) -> DataFrame:
    """``host, template, bad_share`` of every template with labelled pages.

    ``labelled`` has ``host, parent, template, bad`` (1 or 0).  A template whose
    share of bad pages is within the sampling error of its siblings' takes
    their joint counts.  Shares are smoothed towards the host's, and the
    host's towards the whole table's.
    """
    whole = labelled.agg(F.coalesce(F.avg("bad"), F.lit(0.0)).alias("w")).first()["w"]
    counts = [F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")]
    own = labelled.groupBy("host", "parent", "template").agg(*counts)
    siblings = own.groupBy("host", "parent").agg(F.sum("bad").alias("bad_s"), F.sum("n").alias("n_s"))
    hosts = own.groupBy("host").agg(((F.sum("bad") + PRIOR_WEIGHT * whole) / (F.sum("n") + PRIOR_WEIGHT)).alias("prior"))
    joint = (F.col("bad_s") + 1) / (F.col("n_s") + 2)
    error = F.sqrt(joint * (1 - joint) / F.col("n"))
    merged = F.abs(F.col("bad") / F.col("n") - joint) <= SAME_WITHIN * error

    def smoothed(bad: str, n: str) -> Column:
        return (F.col(bad) + PRIOR_WEIGHT * F.col("prior")) / (F.col(n) + PRIOR_WEIGHT)

    return own.join(_lookup(siblings, "siblings"), ["host", "parent"]).join(_lookup(hosts, "hosts"), "host").select(
        "host", "parent", "template", F.when(merged, smoothed("bad_s", "n_s")).otherwise(smoothed("bad", "n")).alias("bad_share")
    )


def judge_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, bad_share`` of every page.

    ``pages`` needs ``page_id`` and ``url``; ``labels`` needs ``page_id``
    (unique) and ``bad`` (1 or 0; others are ignored); other columns are
    ignored.  ``rules`` maps ``host/path`` to ``allow`` or ``block``, and the
    longest fitting rule decides.  Other pages are blocked when the smoothed
    share of bad pages of their template, or of their host where the template
    has no labelled page, reaches one half; without any label on the host they
    are allowed.  A null url has an empty host and path.
    """
    named = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    tree = stored(path_templates(named), "page-templates")
    labels = labels.where("bad in (0, 1)").select("page_id", F.col("bad").cast("int").alias("bad"))
    shares = stored(template_verdicts(tree.join(labels, "page_id").select("host", "parent", "template", "bad")), "shares")
    hosts = _lookup(shares.groupBy("host").agg(F.avg("bad_share").alias("host_share")), "host-shares")
    shares = _lookup(shares.groupBy("host", "template").agg(F.max("bad_share").alias("bad_share")), "template-shares")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    judged = tree.join(shares, ["host", "template"], "left").join(hosts, "host", "left").withColumn("rule", rule)
    share = F.coalesce("bad_share", "host_share", F.lit(0.0))
    by_rule = F.lit(None).cast("string")
    for name, verdict in rules.items():
        by_rule = F.when(F.col("rule") == name, F.lit(verdict)).otherwise(by_rule)
    by_tree = F.when(share >= LEAST_BAD_SHARE, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_tree).alias("verdict"), "template", share.alias("bad_share")
    )
