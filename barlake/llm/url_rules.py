"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

Each URL is expanded into every combination of a host suffix and a path prefix that a rule could
name.  Expressions meet the rules in an equi-join on the first four bytes of their SHA-256 digest;
the full digest then confirms the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Default rules as (verdict, host, path).
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Verdict of a URL that no rule fits.
UNMATCHED = "allow"
#: Hexadecimal digits of the digest that the join compares.
SHORT = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")


def _expressions(lengths: list[int]) -> Column:
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path"))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(fitting, lambda n: F.concat(s, F.col("path").substr(F.lit(1), n)))))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` by its ``url`` column.

    ``rules`` has verdict, host and path.  A rule fits its host and all subdomains if the URL's path
    starts with the rule's path.  The longest fitting rule (host and path together) wins; of equally
    long ones that with the longer host, then a block.  Without a rule the verdict is
    ``UNMATCHED`` and rule is null.  A null URL, or one without ``://``, has empty host and path.
    Repeated rows each get their verdict.  The result columns replace columns of the same names.
    """
    named = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": F.coalesce(url_host(F.col("url")), F.lit("")), "path": F.coalesce(url_path(F.col("url")), F.lit(""))}
    )
    # distinct lengths of rule paths: at most as many as the longest path has characters
    lengths = sorted(r.n for r in rules.select(F.length("path").alias("n")).distinct().collect() if r.n is not None)
    if not lengths:
        return named.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(UNMATCHED)})
    digested = rules.select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length")
    ).withColumn("rule_digest", F.sha2("rule", 256))
    digested = digested.withColumn("short", F.substring("rule_digest", 1, SHORT))
    expanded = (
        named.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(_expressions(lengths)).alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("short", F.substring("digest", 1, SHORT))
    )
    rank = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict")
    # equal digests may still pair a host with another split of the text, such as "a.b" + "/c"; the
    # path always starts with a slash, so host and path part in one way only
    best = (
        expanded.join(digested, "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(rank).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    judged = named.join(best, ["host", "path"], "left")
    return judged.select(*named.columns, "rule", F.coalesce("verdict", F.lit(UNMATCHED)).alias("verdict"))
