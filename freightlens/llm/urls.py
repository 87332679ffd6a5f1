"""Judging URLs by rules and by a tree of path templates, with DataFrame operations alone.

Under each host the segments of paths form a tree.  Where a level has many
different segments, those with few pages under their parent vary from page to page and
become a wildcard, as do segments with digits; what stays are the templates by which a
site builds its paths.  A section with enough pages to be judged alone keeps its name.  Pages with
a known label give each template a purity: its share of bad pages.  Templates
whose share does not differ significantly from that of all templates of the same
depth are merged with these.  The shares are smoothed towards the host's, and
the host's towards even odds, so few pages prove little.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.storage import stored
from freightlens.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
# Words of a URL by which a page counts as labelled bad.
BAD_WORDS = ("casino", "pills", "bets", "adult", "porn", "spam", "ads", "viagra")


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


SITE_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


@dataclass(frozen=True)
class TemplateSettings:
    """When a level is variable, the smoothing in pages, the purity that rejects, and the z value of likeness."""

    branches: int = 12
    smoothing: float = 2.0
    reject_from: float = 0.7
    z: float = 1.96

    @property
    def enough(self) -> int:
        """Pages with which a template can be rejected on a host that has no other bad page."""
        return math.ceil(self.smoothing * self.reject_from / (1 - self.reject_from))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path without query and fragment; both empty without ``://``."""
    start = F.instr(url, "://")
    after = F.coalesce(F.when(start > 0, F.substring(url, start + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: tuple[Rule, ...], value: Callable[[Rule], str]) -> Column:
    """A value of the longest rule that fits ``host`` and ``path``, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):  # the last one set is asked first
        at_host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        found = F.when(at_host & F.startswith("path", F.lit(rule.path)), value(rule)).otherwise(found)
    return found


def contains_word(text: Column, words: tuple[str, ...]) -> Column:
    return F.lower(text).rlike(rf"(^|[^a-z])({'|'.join(words)})([^a-z]|$)")


def with_templates(pages: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Add ``depth`` and ``template``: the path with variable segments as wildcards, from all paths of the host."""
    pages = pages.withColumn("segments", F.array_remove(F.split("path", "/"), ""))
    levels = pages.select("host", F.posexplode("segments").alias("level", "segment")).distinct()
    levels = levels.groupBy("host", "level").count().where(F.col("count") >= settings.branches)
    levels = stored(levels.groupBy("host").agg(F.collect_list("level").alias("variable")), "urls")
    shown = F.transform("segments", lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    pages = pages.join(levels, "host", "left").withColumn("segments", shown)
    variable = levels.select(F.explode("variable").alias("level")).distinct().orderBy("level")
    for (level,) in variable.collect():  # from the top, as parents are templates themselves
        named = F.coalesce(F.array_contains("variable", level), F.lit(False)) & (F.size("segments") > level)
        pages = pages.withColumn("start", F.array_join(F.slice("segments", 1, level + 1), "/"))
        filled = pages.where(named).groupBy("host", "start").count().where(F.col("count") >= settings.enough)
        filled = stored(filled.select("host", "start", F.lit(True).alias("filled")), "urls")
        general = F.transform("segments", lambda s, at: F.when(at == level, "*").otherwise(s))
        segments = F.when(named & F.col("filled").isNull(), general).otherwise(F.col("segments"))
        pages = pages.join(filled, ["host", "start"], "left").withColumn("segments", segments).drop("start", "filled")
    template = F.concat(F.lit("/"), F.array_join("segments", "/")).alias("template")
    return pages.select("page_id", "host", "path", "bad", F.size("segments").alias("depth"), template)


def template_purity(templated: DataFrame, settings: TemplateSettings) -> DataFrame:
    """``host``, ``depth``, ``template``, ``purity``: the smoothed share of bad pages after merging like templates."""
    count = F.count("*").alias("pages"), F.sum(F.col("bad").cast("long")).alias("bad")
    own = templated.groupBy("host", "depth", "template").agg(*count)
    sums = F.sum("pages"), F.sum("bad")
    level = own.groupBy("host", "depth").agg(sums[0].alias("level_pages"), sums[1].alias("level_bad"))
    prior = (sums[1] + settings.smoothing / 2) / (sums[0] + settings.smoothing)
    site = own.groupBy("host").agg(prior.alias("prior"))
    joined = own.join(level, ["host", "depth"]).join(site, "host")
    share = F.col("level_bad") / F.col("level_pages")
    spread = settings.z * F.sqrt(share * (1 - share) / F.col("pages"))
    alike = F.abs(F.col("bad") / F.col("pages") - share) <= spread
    bad = F.when(alike, F.col("level_bad")).otherwise(F.col("bad"))
    pages = F.when(alike, F.col("level_pages")).otherwise(F.col("pages"))
    purity = (bad + settings.smoothing * F.col("prior")) / (pages + settings.smoothing)
    return joined.select("host", "depth", "template", purity.alias("purity"))


def judge_urls(
    pages: DataFrame,
    bad: Column,
    rules: tuple[Rule, ...] = SITE_RULES,
    settings: TemplateSettings = TemplateSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for every input row.

    ``bad`` labels pages by their columns ``host`` and ``path``.  The longest
    rule that fits decides; without one, pages of a template whose purity
    reaches the limit are blocked.  A URL that is NULL or has no ``://`` has an
    empty host and path and is judged like any other.  Repeated rows count as
    pages of their own; other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col).cast("string"))
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    templated = with_templates(split.withColumn("bad", F.coalesce(bad, F.lit(False))), settings)
    # Stored tables have a known size, so while they are small no page is shuffled to its host.
    judged = templated.join(stored(template_purity(templated, settings), "urls"), ["host", "depth", "template"])
    by_template = F.when(F.col("purity") >= settings.reject_from, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(matching_rule(rules, lambda r: r.verdict), by_template)
    rule = matching_rule(rules, lambda r: r.text)
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "template", "purity")


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL; URLs that name a shady trade serve as labelled pages."""
    bad = contains_word(F.concat("host", "path"), BAD_WORDS)
    return judge_urls(read_table(spark, data_dir, "pages"), bad)
