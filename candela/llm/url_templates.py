"""Judge URLs by rules, and by templates of their paths where no rule fits.

For each host a tree of path segments is grown from the root. A segment that few
of a branch's pages share varies from page to page, such as an article number,
and becomes the wildcard ``*``. Frequent segments whose share of blocked pages
does not differ from that of the branch's other pages say nothing of their own and are merged
into the wildcard too; the others stay as branches. What is left are templates such as
``example.com/de/*``. A template is rejected when the smoothed share of blocked
pages among its labelled ones is high; with few labels it leans on the branch
above it, and that on the host and on all pages.

Branches are only ever counted, never brought together row by row, so one host
may hold most pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.batches import passing_tables, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL; both empty for null and for text without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _URL, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null when none does.

    ``rules`` is a short list of (rule, verdict). A rule is a host and the start of a path,
    such as ``example.org/es/``; it holds for the host and all its subdomains.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _smoothed(blocked: Column, labelled: Column, above: Column, strength: float) -> Column:
    """The share of blocked pages, with ``strength`` further pages taken from the branch above."""
    return (blocked + strength * above) / (labelled + strength)


def _branches(pages: DataFrame, least: int, share: float, differs: float, strength: float) -> DataFrame:
    """For each node its wildcard's blocked share, and those of the segments that stay apart.

    A segment stays apart only with ``share`` of the node's pages, so there are at most ``1 / share`` of them.
    """
    counts = pages.where(F.col("segment").isNotNull()).groupBy("node", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.count("blocked").alias("labelled"),
        F.sum(F.coalesce(F.col("blocked"), F.lit(0))).alias("bad"), F.first("above").alias("above"),
    )
    whole = counts.groupBy("node").agg(
        F.sum("n").alias("all_n"), F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"),
        F.first("above").alias("above"),
    )
    others = F.col("all_labelled") - F.col("labelled")
    mean = F.try_divide(F.col("all_bad"), F.col("all_labelled"))
    gap = F.abs(F.try_divide(F.col("bad"), F.col("labelled")) - F.try_divide(F.col("all_bad") - F.col("bad"), others))
    error = F.sqrt(mean * (1 - mean) * (F.try_divide(F.lit(1.0), F.col("labelled")) + F.try_divide(F.lit(1.0), others)))
    apart = (
        counts.where(F.col("n") >= least).drop("above").join(whole, "node")
        .where((F.col("n") >= share * F.col("all_n")) & (gap > differs * error))
        .groupBy("node").agg(
            F.map_from_entries(
                F.collect_list(
                    F.struct("segment", _smoothed(F.col("bad"), F.col("labelled"), F.col("above"), strength))
                )
            ).alias("apart"),
            F.sum("labelled").alias("apart_labelled"), F.sum("bad").alias("apart_bad"),
        )
    )
    rest = [F.col(f"all_{c}") - F.coalesce(F.col(f"apart_{c}"), F.lit(0)) for c in ("bad", "labelled")]
    return whole.join(apart, "node", "left").select("node", "apart", _smoothed(*rest, F.col("above"), strength).alias("star"))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", key: str = "page_id", depth: int = 4,
    least: int = 20, share: float = 0.01, differs: float = 2.6, strength: float = 5.0, reject: float = 0.8,
) -> DataFrame:
    """Allow or block every URL.

    Returns ``id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and
    ``blocked_share``, the smoothed share of the template, for every row. A page that a rule
    decides is labelled by it, and the tree learns from these pages; the
    others are blocked when their template's share is ``reject`` or more.

    A tree has ``depth`` levels; what follows in a longer path is its last
    segment. ``least`` and ``share`` say how many pages a frequent segment has,
    ``differs`` by how many standard errors a branch that stays apart differs
    from its siblings, and ``strength`` how many labels the branch above counts as. Null URLs
    and those without ``://`` have an empty host and path. Equal rows are
    judged alike; without any labelled page all are allowed.
    """
    host, path = host_and_path(F.col(url))
    found = pages.select(F.col(key).alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    spark = pages.sparkSession
    with passing_tables(spark) as passing:
        judged = passing(found.select("*", rule.alias("rule"), verdict.alias("ruled")), "urls")
        blocked = F.when(F.col("ruled").isNotNull(), (F.col("ruled") == "block").cast("int"))
        seen = judged.agg(F.count("ruled"), F.count(F.when(F.col("ruled") == "block", 1))).first()
        steps = F.split(F.regexp_replace("path", "^/", ""), "/", depth)
        tree = judged.select(
            "*", blocked.alias("blocked"), F.when(F.col("path") != "", steps).alias("steps"),
            F.col("host").alias("node"), F.lit(seen[1] / seen[0] if seen[0] else 0.0).alias("above"),
        )
        # The first level is the host itself; its share leans on that of all pages.
        hosts = tree.groupBy("node").agg(
            _smoothed(F.sum(F.coalesce("blocked", F.lit(0))), F.count("blocked"), F.first("above"), strength).alias("star")
        )
        tree = passing(tree.join(hosts, "node").withColumn("above", F.col("star")).drop("star"), "hosts")
        for level in range(depth):
            pages_here = tree.withColumn("segment", F.get("steps", F.lit(level)))
            known = F.col("apart")[F.col("segment")]
            step = F.when(known.isNotNull(), F.col("segment")).otherwise("*")
            there = F.col("segment").isNotNull()
            tree = passing(
                pages_here.join(_branches(pages_here, least, share, differs, strength), "node", "left").select(
                    *[c for c in tree.columns if c not in ("node", "above")],
                    F.when(there, F.concat_ws("/", "node", step)).otherwise(F.col("node")).alias("node"),
                    F.when(there, F.coalesce(known, F.col("star"))).otherwise(F.col("above")).alias("above"),
                ),
                f"level-{level}",
            )
        by_template = F.when(F.col("above") >= reject, "block").otherwise("allow")
        return stored(
            tree.select(
                "id", "host", "path", "rule", F.coalesce("ruled", by_template).alias("verdict"),
                F.col("node").alias("template"), F.col("above").alias("blocked_share"),
            ),
            "judged-urls",
        )
