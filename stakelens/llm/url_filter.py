"""Block or allow web addresses by rules for hosts and paths, and carry blocks over to aliases.

Redirects and canonical links say that two addresses lead to the same page, so
a page that is blocked under one address is blocked under all of them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.llm.tables import saved
from stakelens.operators.graph import connected_components

# Scheme, host and path of an address; the path ends at a query or fragment.
_ADDRESS = r"(?s)^(.*?://)([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, group), F.lit(""))


def url_host(url: Column) -> Column:
    """The host in lower case; empty for NULL and where there is no ``://``."""
    return _ascii_lower(_part(url, 2))


def url_path(url: Column) -> Column:
    return _part(url, 3)


def same_address(url: Column) -> Column:
    """The address that a server sees: without fragment, scheme and host in lower case."""
    sent = F.regexp_replace(url, "(?s)#.*$", "")
    site = F.length(_part(sent, 1)) + F.length(_part(sent, 2))
    return F.concat(_ascii_lower(F.substr(sent, F.lit(1), site)), F.substr(sent, site + 1))


def _attribute(tag: Column, name: str) -> Column:
    """The value of an attribute, quoted or not; empty if it is missing."""
    value = F.regexp_extract(tag, rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", 1)
    return F.trim(F.replace(F.regexp_replace(value, "^[\"']|[\"']$", ""), F.lit("&amp;"), F.lit("&")))


def _absolute(link: Column, url: Column) -> Column:
    """A link as the page at ``url`` means it."""
    site = F.concat(_part(url, 1), _part(url, 2))
    folder = F.regexp_replace(url_path(url), "[^/]*$", "")
    return (
        F.when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(F.regexp_replace(_part(url, 1), "//$", ""), link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(site, F.when(folder == "", F.lit("/")).otherwise(folder), link))
    )


def page_aliases(pages: DataFrame) -> DataFrame:
    """Where pages say that they belong: ``url, target`` of canonical links and refreshing headers."""
    canonical = F.regexp_extract("html", r"""(?is)<link\b[^>]*\srel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract("html", r"""(?is)<meta\b[^>]*\shttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    moved = F.regexp_extract(_attribute(refresh, "content"), r"""(?is)url\s*=\s*["']?([^"']+)""", 1)
    links = pages.select("url", F.explode(F.array(_attribute(canonical, "href"), moved)).alias("link"))
    return links.where("link <> ''").select("url", _absolute(F.col("link"), F.col("url")).alias("target"))


def _ruled(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each address: ``address, rule, ruled``; none without one."""
    labels = F.split(url_host(F.col("address")), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    sites = addresses.select("address", url_path(F.col("address")).alias("address_path"), F.explode(above).alias("site"))
    named = rules.select(_ascii_lower(F.col("host")).alias("site"), "path", F.concat("host", "path").alias("rule"), F.col("verdict").alias("ruled"))
    fitting = sites.join(named, "site").where(F.col("address_path").startswith(F.col("path")))
    # Of equal rules with different verdicts, allow wins.
    order = F.struct(F.length("rule"), "rule", F.col("ruled") == "allow")
    return fitting.groupBy("address").agg(F.max_by(F.struct("rule", "ruled"), order).alias("r")).select("address", "r.*")


def judge_addresses(pages: DataFrame, rules: DataFrame, redirects: DataFrame) -> DataFrame:
    """Allow or block every page by rules, and by its aliases where no rule fits.

    ``rules`` has ``host, path, verdict`` ("allow" or "block"). A rule fits
    its host and all subdomains where the path of the address begins with the
    rule's; the longest rule wins. ``redirects`` has ``url, target``; the
    canonical links inside ``pages`` (``page_id, url, html``) are added.
    Addresses that these connect, over any number of steps, are aliases. A
    page without a rule is blocked if an alias is blocked by a rule and none
    is allowed by one; otherwise it is allowed. So an explicit rule always
    stands above what aliases say.

    Returns ``page_id, host, path, rule, verdict``, one row per row of
    ``pages``. A NULL address, or one without ``://``, has an empty host and
    path, no rule and no aliases by redirect, and is allowed. Repeated pages,
    rules and redirects change nothing. Other columns are ignored; an empty
    table of pages gives an empty result.
    """
    url = F.col("url")
    known = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), same_address(url).alias("address"))
    said = redirects.select("url", "target").union(page_aliases(pages))
    links = saved(said.select(same_address(F.col("url")).alias("a"), same_address(F.col("target")).alias("b")).where("a <> b").distinct())
    addresses = known.select("address").union(links.select("a")).union(links.select("b")).where("address is not null").distinct()
    ruled = saved(_ruled(addresses, rules))

    aliases = connected_components(links).withColumnRenamed("node", "address")
    groups = aliases.join(ruled, "address").groupBy("component").agg(F.min("ruled").alias("least"))  # "allow" comes first
    blocked = aliases.join(groups.where("least = 'block'"), "component").select("address", F.lit(True).alias("by_alias"))
    verdict = F.coalesce("ruled", F.when(F.col("by_alias"), "block").otherwise("allow"))
    return known.join(ruled, "address", "left").join(blocked, "address", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
