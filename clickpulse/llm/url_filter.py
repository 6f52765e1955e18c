"""URL block lists that reach a page's aliases."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components


class UrlRule(NamedTuple):
    """``verdict`` (``allow`` or ``block``) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; empty without ``://`` or for a null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is undefined."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The rule with the longest host and path that fits, as a struct (rule, verdict);
    null if none does. Of a rule given with both verdicts, ``allow`` holds."""
    by_host: dict[str, dict[str, str]] = {}
    for verdict, rule_host, rule_path in rules:
        paths = by_host.setdefault(rule_host.lower(), {})
        paths[rule_path] = "allow" if "allow" in (verdict, paths.get(rule_path)) else verdict
    if not by_host:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    table = F.create_map(*[x for h, paths in by_host.items() for x in (F.lit(h), F.array(*[
        F.struct(F.lit(len(h) + len(p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
        for p, v in paths.items()]))])
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    known = F.filter(F.transform(suffixes, lambda s: F.try_element_at(table, s)), lambda r: r.isNotNull())
    best = F.array_max(F.filter(F.flatten(known), lambda r: path.startswith(r["path"])))
    return F.when(best.isNotNull(), F.struct(best["rule"].alias("rule"), best["verdict"].alias("verdict")))


def page_node(host: Column, path: Column) -> Column:
    """One name for the addresses that differ only in scheme, query, fragment or a last slash."""
    return F.concat(host, F.regexp_replace(path, "/+$", ""))


def alias_edges(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges ``a``, ``b`` between a page and the address that its canonical link or its
    refresh redirect names; relative addresses need a leading slash."""
    tag = F.coalesce(
        F.regexp_extract(F.col(html), r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""", 1), F.lit(""))
    refresh = F.coalesce(
        F.regexp_extract(F.col(html), r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1), F.lit(""))
    named = pages.select(F.col(url).alias("url"), F.explode(F.filter(F.array(tag, refresh), lambda x: x != "")).alias("to"))
    whole = F.when(F.col("to").startswith("//"), F.concat(F.lit("http:"), F.col("to"))).when(
        F.col("to").startswith("/"), F.concat(F.lit("http://"), url_host(F.col("url")), F.col("to"))).otherwise(F.col("to"))
    node = lambda u: page_node(url_host(u), url_path(u))
    return named.select(node(F.col("url")).alias("a"), node(whole).alias("b")).where("a != '' and b != ''")


def judge_urls(pages: DataFrame, rules: list[UrlRule], edges: DataFrame | None = None,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """A verdict for every page: ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides. A page without a rule takes the decision of
    its aliases: addresses joined by ``edges`` (:func:`alias_edges` or a crawler's
    redirect log), over any number of steps. If a rule allows one of them, the page is
    allowed; else if a rule blocks one, it is blocked; else it is allowed. Rules also
    judge the addresses that only edges name. A null url has an empty host and path.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    judged = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    own = [F.col(key), F.col("host"), F.col("path"), F.col("found.rule").alias("rule")]
    if edges is None:
        return judged.select(*own, F.coalesce("found.verdict", F.lit("allow")).alias("verdict"))
    groups = connected_components(edges)
    # a linked address is judged as written and, as a folder, with its slash
    slash = F.instr("node", "/")
    node_host = F.when(slash > 0, F.substring_index("node", "/", 1)).otherwise(F.col("node"))
    node_path = F.concat(F.expr("substr(node, length(substring_index(node, '/', 1)) + 1)"), F.lit("/"))
    verdicts = groups.withColumn("verdict", matching_rule(node_host, node_path, rules)["verdict"])
    decided = verdicts.groupBy("component").agg(
        F.when(F.max(F.col("verdict") == "allow"), "allow").when(F.max(F.col("verdict") == "block"), "block").alias("by_alias"))
    aliases = groups.join(decided.where("by_alias is not null"), "component").select("node", "by_alias")
    return (judged.withColumn("node", page_node(F.col("host"), F.col("path"))).join(aliases, "node", "left")
            .select(*own, F.coalesce("found.verdict", "by_alias", F.lit("allow")).alias("verdict")))
