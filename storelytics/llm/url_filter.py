"""Judging pages by rules for their addresses, across redirects and aliases.

A rule names a host with all its subdomains and the beginning of a path; the
longest rule that fits a page decides. Pages without a rule take over the verdict
of the pages they are equivalent to: pages joined by redirects and canonical links
form a connected component. Everything runs as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.llm.aliases import alias_groups

#: host, path, verdict
Rule = tuple[str, str, str]

DEFAULT_RULES: tuple[Rule, ...] = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
                       _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of length, verdict and rule, or NULL.

    Of rules of equal length one that allows wins. ``rules`` is a list kept by
    hand: it becomes part of the query plan."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(len(h) + len(p)).alias("length"),
                            F.lit(int(verdict == "allow")).alias("allow"), F.lit(h + p).alias("rule")))
            for h, p, verdict in rules]
    none = F.lit(None).cast("struct<length:int,allow:int,rule:string>")
    return F.array_max(F.array(none, *fits))


def address(url: Column) -> Column:
    """``url`` as a server gets it: the host in lower case and no fragment."""
    parts = r"(?s)^(.*?://)[^/?#]*([^#]*)"
    return F.concat(F.regexp_extract(url, parts, 1), url_host(url), F.regexp_extract(url, parts, 2))


def resolve(url: Column, target: Column) -> Column:
    """The address that the link ``target`` on the page ``url`` leads to.

    A target may be a whole address or begin with ``//``, ``/`` or ``?``; any other
    one starts from the page's folder. ``.`` and ``..`` are resolved. NULL for an
    empty target, a mere fragment, and schemes such as ``mailto:``."""
    scheme, host = F.regexp_extract(url, "(?s)^(.*?)://", 1), url_host(url)
    target = F.regexp_replace(F.trim(target), "(?s)#.*", "")
    path, query = F.regexp_extract(target, r"(?s)^([^?]*)", 1), F.regexp_extract(target, r"(?s)(\?.*)$", 1)
    folder = F.regexp_replace(url_path(url), "[^/]*$", "")
    whole = F.when(path.startswith("/"), path).when(path == "", url_path(url)).otherwise(
        F.concat(F.when(folder == "", "/").otherwise(folder), path))
    # A last "." or ".." names a folder.
    steps = F.split(F.regexp_replace(whole, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done)
        .otherwise(F.concat(done, F.array(step)))))
    here = F.concat(scheme, F.lit("://"), host, F.lit("/"), F.array_join(kept, "/"), query)
    return (F.when(target == "", None).when(target.startswith("//"), address(F.concat(scheme, F.lit(":"), target)))
            .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), address(target))
            .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None).otherwise(here))


def page_links(pages: DataFrame) -> DataFrame:
    """Pairs (src, dst) of addresses that stand for the same page.

    Taken from each row of ``pages`` (url, html): the target of a canonical link
    and the target of an immediate redirect in a meta element."""
    url, html = F.col("url"), F.col("html")
    tag = {"canonical": r"""(?i)<link\b[^>]*\brel=["']?canonical\b[^>]*>""",
           "refresh": r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*>"""}
    canonical = F.regexp_extract(F.regexp_extract(html, tag["canonical"], 0),
                                 r"""(?i)\bhref=["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, tag["refresh"], 0),
                               r"""(?i)\burl=["']?([^"'\s>]+)""", 1)
    return (pages.where(url.contains("://"))
            .select(url, F.explode(F.array(canonical, refresh)).alias("target")).where("target != ''")
            .select(address(url).alias("src"), resolve(url, F.col("target")).alias("dst"))
            .where("src != dst"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES,
                links: DataFrame | None = None) -> DataFrame:
    """The verdict on every row of ``pages`` (page_id, url, html).

    Returns page_id, host, path, rule (host and path of the longest rule that
    fits, else NULL), verdict (allow or block) and inherited (whether the verdict
    comes from equivalent pages). Pages are equivalent if redirects or canonical
    links join them, in any number of steps; other spellings of an address are
    other pages. Equivalent pages need not be rows of ``pages``: the rules judge
    the targets of links too. A page without a rule is allowed if an equivalent
    page is allowed by a rule, else blocked if one is blocked by a rule, else
    allowed. ``links`` (src, dst) may add redirects known from elsewhere. A NULL
    url, or one without ``://``, has an empty host and path, no rule and no
    equivalents. Other columns are ignored."""
    named = page_links(pages)
    if links is not None:
        named = named.unionByName(links.select(*[address(F.col(c)).alias(c) for c in ("src", "dst")]))
    groups = alias_groups(named)
    rule = matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)
    verdicts = (groups.withColumn("match", rule).groupBy("alias_group").agg(F.max("match.allow").alias("group_allow"))
                .where("group_allow IS NOT NULL"))
    inherited = groups.join(verdicts, "alias_group").select(F.col("url").alias("alias"), "group_allow")
    judged = pages.select("page_id", "url").withColumn("match", rule)
    linkable = F.col("match").isNull() & F.coalesce(F.col("url").contains("://"), F.lit(False))
    open_pages = (judged.where(linkable).withColumn("alias", address(F.col("url")))
                  .join(inherited, "alias", "left").drop("alias"))
    decided = judged.where(~linkable).withColumn("group_allow", F.lit(None).cast("int"))
    allow = F.coalesce("match.allow", "group_allow", F.lit(1))
    return decided.unionByName(open_pages).select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.col("match.rule").alias("rule"), F.when(allow == 1, "allow").otherwise("block").alias("verdict"),
        F.col("group_allow").isNotNull().alias("inherited"))
