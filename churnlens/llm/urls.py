"""Allow or block pages by rules on their address, and carry decisions over to aliases.

A blocked page often comes back under another address that redirects to it or
names it as its canonical page. Addresses connected by such links form one
group; a page that no rule names follows the rules that fit its group, and an
explicit allow in the group wins over a block. Rules also fit addresses that
links only lead to and that are no pages of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
#: Parts of an address that do not change the page: mobile and www hosts, endings, and tracking parameters.
ALIAS_HOST = r"^(www|m)\."
ALIAS_ENDING = r"(/index)?(\.html?)?/*$"
TRACKING = r"(?<=[?&])(utm_[a-z]+|ref|gclid|fbclid)=[^&]*(&|$)"


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))


def host_of(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty for a null or a URL without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL up to its query or fragment, as written; empty where :func:`host_of` is."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def page_key(url: Column) -> Column:
    """One key for all spellings of a page's address; null where there is no host."""
    host = F.regexp_replace(host_of(url), ALIAS_HOST, "")
    path = F.regexp_replace(path_of(url), ALIAS_ENDING, "")
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    return F.when(host != "", F.concat(host, path, F.regexp_replace(query, "[?&]$", "")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The rule (``verdict``, ``rule``) that fits an address with the longest text; null if none does.

    ``rules`` holds (verdict, host, path) and is part of the query, so it
    should stay a policy of some hundred lines. A rule fits its host, all
    subdomains, and paths that start with its own.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]), r[0] == "allow")):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + start).alias("rule"))).otherwise(found)
    return found


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""

    def step(kept: Column, part: Column) -> Column:
        back = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(1)))
        return F.when(part == "..", back).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))

    parts = F.split(F.regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    return F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")


def absolute_address(target: Column, url: Column) -> Column:
    """The address that a link on the page ``url`` leads to."""
    site, path = F.regexp_extract(url, "^.*?://[^/?#]*", 0), path_of(url)
    folder = F.concat(site, F.when(path == "", "/").otherwise(F.regexp_replace(path, "[^/]*$", "")))
    address = (
        F.when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path, target))
        .when(target.startswith("#"), url)
        .otherwise(F.concat(folder, target))
    )
    start, rest = F.regexp_extract(address, "^[^/?#]*//[^/?#]*", 0), F.regexp_extract(address, "^[^?#]*(.*)", 1)
    return F.concat(start, _without_dots(path_of(address)), rest)


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (``page``, ``target``) between page keys, from canonical links and redirects in the HTML.

    ``address`` is the target's address in full.
    """
    target = F.explode(F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1)))
    links = pages.where("url like '%://%'").select("url", target.alias("target")).where("target != ''")
    links = links.select("url", absolute_address(F.col("target"), F.col("url")).alias("address"))
    return links.select(page_key(F.col("url")).alias("page"), page_key(F.col("address")).alias("target"), "address")


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Host, path, rule, verdict and reason of every page.

    The longest fitting rule decides. Without one, the page is blocked if a
    rule blocks an alias and none allows one. Null URLs and URLs without a host
    have no aliases and are allowed. Repeated pages are each judged.
    """
    url = F.col("url")
    judged = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"), page_key(url).alias("key"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    links = alias_links(pages).checkpoint()
    groups = connected_components(links.select("page", "target")).withColumnsRenamed({"node": "key", "component": "group"})
    judged = judged.join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))
    address = F.col("address")
    targets = links.select(F.col("target").alias("key"), matching_rule(host_of(address), path_of(address), rules).alias("found")).distinct()
    targets = targets.join(groups, "key", "left").select(F.coalesce("group", "key").alias("group"), "found")
    blocked = (
        judged.select("group", "found").union(targets)
        .where("group is not null and found is not null")
        .groupBy("group")
        .agg(F.max(F.col("found.verdict") == "allow").alias("allowed"))
        .where("not allowed")
        .select("group", F.lit("block").alias("inherited"))
    )
    return judged.join(blocked, "group", "left").select(
        "page_id", "url", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"),
        F.when(F.col("found").isNotNull(), "rule").when(F.col("inherited").isNotNull(), "alias").otherwise("none").alias("reason"),
    )
