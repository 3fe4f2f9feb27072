"""Allow and block rules for URLs, carried over redirects and canonical links."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


# The site policy of the crawl: verdict, host, start of the path.
POLICY = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def query_of(url: Column) -> Column:
    """From ``?`` up to ``#`` or the end, where something follows the mark; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]+)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """Host, path and query: what makes two URLs the same page.  Null without a host."""
    return F.when(host_of(url) != "", F.concat(host_of(url), path_of(url), query_of(url)))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/\.{1,2}$", "$0/"), "/")
    taken = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    return F.when(path.rlike(r"/\.{1,2}(?:/|$)"), F.concat(F.lit("/"), F.array_join(taken, "/"))).otherwise(path)


def resolved(base: Column, target: Column) -> Column:
    """The address, without fragment, that a link to ``target`` on the page ``base`` leads to.

    ``target`` may be a whole URL, ``//host/path``, a path from the root or from the page's
    folder, or only a query or fragment.  Null where it leads to no host (``mailto:``, say).
    """
    whole = target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://")
    url = F.when(whole, target).when(target.startswith("//"), F.concat(F.lit("http:"), target))
    place = F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    asked = F.regexp_extract(target, r"(?s)^[^?#]*(\?[^#]+)", 1)
    query = (F.when(url.isNotNull(), query_of(url)).when((place == "") & (asked == ""), query_of(base))
             .otherwise(asked))
    folder = F.regexp_replace(path_of(base), r"[^/]*$", "")
    path = (F.when(place == "", path_of(base)).when(place.startswith("/"), place)
            .otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), place)))
    host = F.when(url.isNotNull(), host_of(url)).when(~target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), host_of(base))
    return F.when(host != "", F.concat(F.lit("http://"), host, _without_dots(
        F.when(url.isNotNull(), path_of(url)).otherwise(path)), query))


def _by_rule(host: Column, path: Column, policy: tuple[UrlRule, ...], value) -> Column:
    """``value`` of the longest rule that fits, or null."""
    longest = sorted(policy, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), value(r))
                        for r in longest], F.lit(None).cast("string"))


def _usual_form(host: Column, path: Column, query: Column) -> Column:
    """The address that sites send a page's variants to: no www or mobile host, no index, ending or last slash."""
    plain = F.regexp_replace(path, r"(?:/index)?(?:\.html?|\.php)?/*$", "")
    return F.concat(F.regexp_replace(host, r"^(?:www|m|mobile|amp)\.(?=[^.]+\.)", ""), plain, query)


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str | None = "html",
               redirects: DataFrame | None = None, policy: tuple[UrlRule, ...] = POLICY,
               default: str = "allow") -> DataFrame:
    """A verdict for every page: columns ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides.  A page without one takes the verdict of its
    aliases: pages that redirects (``redirects`` with columns ``source`` and ``target``),
    canonical links and page refreshes in the HTML, or the usual variants of an address
    tie together, directly or through others.  Targets may be relative to the page, or to
    the ``<base>`` of its HTML.  Addresses that differ in their query are different pages.  One allowed alias allows the page;
    else one blocked alias blocks it; else ``default`` holds.  A null URL, or one
    without ``://``, has empty host and path, no rule and no alias.  Every row gives a row.

    Only addresses go into the search for aliases, each once, so a page that very many
    others point to costs no more than they do.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"),
                          query_of(F.col(url_col)).alias("query")).select(
        "*", _by_rule(F.col("host"), F.col("path"), policy, lambda r: F.lit(r.host + r.path)).alias("rule"),
        _by_rule(F.col("host"), F.col("path"), policy, lambda r: F.lit(r.verdict)).alias("ruled"),
        F.when(F.col("host") != "", F.concat("host", "path", "query")).alias("address"))

    addresses = judged.where("address is not null")
    links = [addresses.select(F.col("address").alias("a"), _usual_form(F.col("host"), F.col("path"), F.col("query")).alias("b"))]
    if html_col:
        for pattern in (_CANONICAL, _REFRESH):
            target = F.regexp_extract(html_col, pattern, 1)
            found = pages.select(F.col(url_col).alias("source"), target.alias("target"),
                                 F.regexp_extract(html_col, _BASE, 1).alias("base")).where("target <> ''")
            base = F.when(F.col("base") == "", F.col("source")).otherwise(resolved(F.col("source"), F.col("base")))
            found = found.select("source", "target", base.alias("base"))
            links.append(found.select("source", resolved(F.col("base"), F.col("target")).alias("target")))
    if redirects is not None:
        links.append(redirects.select("source", resolved(F.col("source"), F.col("target")).alias("target")))
    edges = links[0]
    for link in links[1:]:
        edges = edges.union(link.select(*[address_of(F.col(c)) for c in ("source", "target")]))
    aliases = connected_components(edges, "a", "b")

    decided = (addresses.where("ruled is not null").select("address", "ruled").distinct()
               .join(aliases, F.col("address") == F.col("id"))
               .groupBy("component").agg(F.min("ruled").alias("carried")))          # allow comes before block
    carried = aliases.join(decided, "component").select(F.col("id").alias("address"), "carried")
    return judged.join(carried, "address", "left").select(
        id_col, "host", "path", "rule", F.coalesce("ruled", "carried", F.lit(default)).alias("verdict"))
