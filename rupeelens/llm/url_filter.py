"""URL verdicts from rules and, where no rule fits, from path templates.

Rules name a host (with its subdomains) and the start of a path; the longest
that fits decides, and its URLs serve as labelled examples for the rest.

Every host has a tree of path templates. Segments that hold digits become
wildcards. So do those of one URL each where most URLs have their own, and
branches of one parent whose shares of blocked examples do not differ
statistically from the parent's: they are merged into one wildcard branch. A
template is rejected when its smoothed share of blocked examples reaches a
threshold; the smoothing pulls it towards its parent, the parent towards its
own, and the host towards the average of all.

The tree is as deep as the rules' paths. Examples get their labels from these
paths, so below that depth they no longer differ. Sums of a parent's branches are
combined aggregates joined back to them; no task holds all URLs of a host.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WILD = "*"


@dataclass(frozen=True)
class Rule:
    """A host such as ``com`` or ``example.org`` with the start of its paths, such as ``/es/``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fits(rule: Rule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)


def _first_fitting(rules: Sequence[Rule], host: Column, path: Column, value) -> Column:
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):  # the longest is asked first
        found = F.when(_fits(rule, host, path), F.lit(value(rule))).otherwise(found)
    return found


def _template_segment(path: Column, place: int) -> Column:
    """Segment ``place`` of a path, a wildcard if it holds digits; empty if there is none."""
    segment = F.coalesce(F.get(F.split(path, "/"), F.lit(place)), F.lit(""))
    return F.when(segment.rlike("[0-9]"), _WILD).otherwise(segment)


def _share(blocked: Column, labelled: Column, towards: Column, weight: float) -> Column:
    return (blocked + weight * towards) / (labelled + weight)


def _grown(level: DataFrame, parent: list[str], weight: float, z: float, most_own: float) -> DataFrame:
    """Merge the branches of each parent and replace its ``share`` by that of each branch."""
    urls, labelled, blocked = (F.col(c) for c in ("urls", "labelled", "blocked"))
    parents = level.groupBy(*parent).agg(
        F.count("*").alias("_branches"), F.sum(urls).alias("_urls"), F.sum(labelled).alias("_labelled"), F.sum(blocked).alias("_blocked")
    )
    pooled = F.col("_blocked") / F.col("_labelled")
    alike = F.abs(blocked / labelled - pooled) <= z * F.sqrt(pooled * (1 - pooled) / labelled)
    own = (urls == 1) & (F.col("_branches") > most_own * F.col("_urls"))
    marked = level.join(parents, parent).withColumn("_merged", own | F.when(labelled == 0, True).otherwise(alike))
    merged = marked.where("_merged").groupBy(*parent).agg(F.sum(labelled).alias("_l"), F.sum(blocked).alias("_b"))
    share = F.when(F.col("_merged"), _share(F.col("_b"), F.col("_l"), F.col("share"), weight)).otherwise(
        _share(blocked, labelled, F.col("share"), weight)
    )
    return marked.join(merged, parent, "left").withColumn("share", share)


def template_shares(templates: DataFrame, segments: list[str], weight: float, z: float, most_own: float) -> DataFrame:
    """(host, *segments, share) for counted templates (host, *segments, urls, labelled, blocked)."""
    totals = templates.agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l")).first()
    average = F.lit((totals["b"] or 0) / totals["l"] if totals["l"] else 0.0)
    sums = [F.sum(c).alias(c) for c in ("urls", "labelled", "blocked")]
    parent = ["host"]
    shares = templates.groupBy("host").agg(*sums).select("host", _share(F.col("blocked"), F.col("labelled"), average, weight).alias("share"))
    for segment in segments:
        level = templates.groupBy(*parent, segment).agg(*sums).join(shares, parent)
        shares = _grown(level, parent, weight, z, most_own).select(*parent, segment, "share")
        parent = [*parent, segment]
    return shares


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url: str = "url",
    reject_from: float = 0.5,
    weight: float = 5.0,
    z: float = 2.58,
    most_own: float = 0.5,
) -> DataFrame:
    """``pages`` with host, path, rule (its name or null) and verdict (``allow`` or ``block``).

    ``weight`` is how many examples the smoothing counts as; branches within
    ``z`` standard errors of their parent are merged; where there are more
    segments than a share of ``most_own`` of the URLs, those of a single URL become
    wildcards. Columns of the result's names are replaced. URLs without a host
    share one tree; with no blocked examples at all every template is allowed.
    Repeated rows stay and count as often as they occur.
    """
    depth = max((sum(map(bool, rule.path.split("/"))) for rule in rules), default=0)
    segments = [f"_segment{i}" for i in range(1, depth + 1)]
    host, path = F.col("host"), F.col("path")
    results = ["host", "path", "rule", "verdict"]
    row = F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("_row")  # its names can't clash with those used here
    judged = pages.select(row, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).withColumns(
        {
            "rule": _first_fitting(rules, host, path, lambda r: r.name),
            "_ruled": _first_fitting(rules, host, path, lambda r: r.verdict),
        }
        | {segment: _template_segment(path, i) for i, segment in enumerate(segments, 1)}
    )
    templates = judged.groupBy("host", *segments).agg(
        F.count("*").alias("urls"), F.count("_ruled").alias("labelled"), F.count_if(F.col("_ruled") == "block").alias("blocked")
    )
    shares = template_shares(templates, segments, weight, z, most_own).withColumnRenamed("share", "_share")
    verdict = F.coalesce("_ruled", F.when(F.col("_share") >= reject_from, "block").otherwise("allow"))
    judged = judged.join(shares, ["host", *segments], "left").withColumn("verdict", verdict)
    return judged.select(*(F.col("_row")[c].alias(c) for c in pages.columns if c not in results), *results)
