"""Judge page addresses by host and path rules and by a list of blocked addresses.

The list may be far larger than memory: a blocked Bloom filter of bounded size
lets most pages pass without a shuffle, and an exact join on the canonical
address settles the rest, so a page is never blocked by a false positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.bloom import split

# (verdict, host, path): a rule holds for its host and all subdomains, for paths that start with its path.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, fragment, tracking parameters or final slash."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(
        F.split(query, "&"), lambda x: (x != "") & ~x.rlike(r"^(utm_[a-z]+|ref)="))), "&")
    page = F.concat(host_of(url), F.regexp_replace(path_of(url), r"(/|\.html)$", ""))
    return F.when(_after_scheme(url).isNotNull(), F.when(kept != "", F.concat(page, F.lit("?"), kept)).otherwise(page))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple = RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    The longest rule that fits decides; a page no rule fits is blocked if its
    canonical address is in ``listed(url)`` and allowed otherwise. Addresses
    that are null or have no ``://`` have an empty host and path and are
    allowed. Repeated pages are judged each; repeated and null addresses in the
    list change nothing; other columns are ignored.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                          canonical(F.col("url")).alias("address"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    judged = judged.withColumns({"rule": rule, "verdict": verdict})
    blocked = listed.select(canonical(F.col("url")).alias("listed")).filter("listed IS NOT NULL").distinct()
    maybe, free = split(judged, "address", blocked, "listed")
    settled = maybe.join(blocked, F.col("address") == F.col("listed"), "left")
    out = ("page_id", "host", "path", "rule")
    return (free.select(*out, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
            .unionByName(settled.select(*out, F.coalesce("verdict", F.when(F.col("listed").isNotNull(), "block")
                                                         .otherwise("allow")).alias("verdict"))))
