"""URL filtering that treats all addresses of one page alike.

Rules allow or block a host, its subdomains and everything under a path.
Pages without a rule of their own follow their aliases. Addresses are linked by
redirects, by canonical links in pages, and by the redirects that sites usually
have: from ``www.`` and ``m.`` hosts, closing slashes and ``.html`` to the plain
address. Many sites tell pages apart by the query string, so it is part of an
address; only parameters that track visitors make no difference. Linked addresses form connected components, and the rules met anywhere in a
component decide for all its members. An explicit allow outweighs a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookbook.llm.text import lower_ascii
from lookbook.operators.graph import components_of_edges
from lookbook.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"
RULES = [
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
]

# Query parameters that record where a visitor came from.
TRACKING = r"^(?:utm_\w+|gclid|gclsrc|dclid|gbraid|wbraid|fbclid|msclkid|yclid|twclid|igshid|mc_[ce]id|_ga|_gl)(?:=|$)"
AFTER_SCHEME = r"(?s)^.*?://(.*)$"
CANONICAL_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
REFRESH_TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an absolute URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 1), F.lit(""))
    host = lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1))
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (verdict, rule), or null."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    fits = []
    for verdict, rule in longest_first:
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (host == rule_host) | host.endswith(f".{rule_host}")
        found = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        fits.append(F.when(on_host & path.startswith(slash + rule_path), found))
    return F.coalesce(*fits)


def query_string(url: Column) -> Column:
    """The query of an absolute URL with its question mark, or an empty string."""
    rest = F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 1), F.lit(""))
    return F.regexp_extract(rest, r"^[^?#]*(\?[^#]+)", 1)


def page_address(host: Column, path: Column, query: Column) -> Column:
    """Host, path and query as one name; null without a host."""
    return F.when(host != "", F.concat(host, path, query))


def plain_address(host: Column, path: Column, query: Column) -> Column:
    """The address to which sites usually redirect this one, without tracking parameters; null without a host."""
    site = F.regexp_replace(host, r"^(?:www|m)\.", "")
    page = F.regexp_replace(path, r"(?:/index)?(?:\.html?)?/*$", "")
    telling = F.filter(F.split(F.substr(query, F.lit(2)), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    kept = F.when(F.size(telling) > 0, F.concat(F.lit("?"), F.array_join(telling, "&"))).otherwise("")
    return F.when(host != "", F.concat(site, page, F.when(query == "", "").otherwise(kept)))


def link_target(host: Column, path: Column, link: Column) -> Column:
    """Absolute form of a link found on the page at ``host`` and ``path``."""
    site = F.concat(F.lit("http://"), host)
    folder = F.regexp_replace(path, r"[^/]*$", "")
    return (
        F.when(link == "", None)
        .when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("?"), F.concat(site, path, link))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Edges (a, b) between page addresses, from canonical links and refresh redirects in ``html``."""
    tags = [
        F.regexp_extract(F.regexp_extract("html", CANONICAL_TAG, 0), HREF, 1),
        F.regexp_extract(F.regexp_extract("html", REFRESH_TAG, 0), REFRESH_TARGET, 1),
    ]
    # Most pages have neither tag; a plain text search finds that out cheaply.
    tagged = pages.where(F.lower("html").contains("canonical") | F.lower("html").contains("refresh"))
    links = tagged.select("host", "path", "address", F.explode(F.array(*tags)).alias("link"))
    # In HTML, the sign between query parameters is written as an entity.
    links = links.withColumn("link", F.replace("link", F.lit("&amp;"), F.lit("&")))
    target = links.select("address", link_target(F.col("host"), F.col("path"), F.col("link")).alias("target"))
    return _with_plain_addresses(target, "address", "target")


def _with_plain_addresses(links: DataFrame, address: str, target: str) -> DataFrame:
    """Edges from ``address`` to the URL ``target``, and from that one to its plain address."""
    parts = *host_and_path(F.col(target)), query_string(F.col(target))
    ends = links.select(F.col(address).alias("a"), page_address(*parts).alias("b"), plain_address(*parts).alias("c"))
    return ends.select("a", "b").union(ends.select("b", "c"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias_of`` to every row of ``pages``.

    ``pages`` has ``url`` and ``html``; ``redirects`` may hold further (from_url, to_url) rows.
    A page's own longest rule decides. Without one, an allow rule met by any alias allows it,
    else a block rule met by any alias blocks it, else it is allowed. A null or relative URL has
    no rule and no aliases and is allowed. Repeated rows get the same verdict, and input columns
    with the names of added ones are replaced.
    """
    added = ["host", "path", "rule", "verdict", "alias_of"]
    host, path = host_and_path(F.col("url"))
    placed = pages.drop(*added).withColumns({"host": host, "path": path, "_query": query_string(F.col("url"))})
    parts = F.col("host"), F.col("path"), F.col("_query")
    placed = placed.withColumns(
        {
            "address": page_address(*parts),
            "_own": matching_rule(F.col("host"), F.col("path"), rules),
        }
    )
    usual = placed.select(F.col("address").alias("a"), plain_address(*parts).alias("b"))
    links = alias_links(placed).union(usual.where("a <> b"))
    if redirects is not None:
        start = page_address(*host_and_path(F.col("from_url")), query_string(F.col("from_url")))
        links = links.union(_with_plain_addresses(redirects.withColumn("_from", start), "_from", "to_url"))
    # Every linked address counts, whether or not it was crawled.
    split = F.regexp_extract("node", "^([^/?]*)", 1), F.regexp_extract("node", "^[^/?]*([^?]*)", 1)
    linked = components_of_edges(links).withColumn("_rule", matching_rule(*split, rules))
    linked = materialize(linked.select("node", F.col("component").alias("alias_of"), F.col("_rule.verdict").alias("_verdict")))
    decided = linked.groupBy("alias_of").agg(
        *[F.max(F.coalesce(F.col("_verdict") == v, F.lit(False))).alias(v) for v in (ALLOW, BLOCK)]
    )
    inherited = linked.join(decided, "alias_of").select(
        F.col("node").alias("address"),
        "alias_of",
        F.when(F.col(BLOCK) & ~F.col(ALLOW), BLOCK).otherwise(ALLOW).alias("_alias"),
    )
    own = [F.col(f"`{c}`") for c in pages.columns if c not in added]
    return placed.join(inherited, "address", "left").select(
        *own, "host", "path", F.col("_own.rule").alias("rule"),
        F.coalesce("_own.verdict", "_alias", F.lit(ALLOW)).alias("verdict"),
        F.coalesce("alias_of", "address").alias("alias_of"),
    )


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return judge_urls(pages, RULES).drop("url", "html")
