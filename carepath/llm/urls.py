"""URL filters: many pattern rules, of which each URL runs only the few it could match."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.sources.tables import scan_parquet, table_path

#: (verdict, host, first part of the path).  A rule fits its host and all subdomains.
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Words of hosts that sell or lure; they block sites that no rule of SITE_RULES fits.
BLOCKED_HOST_WORDS = ["adult", "ads", "bets", "casino", "pills", "porn", "spam", "xxx"]
RULE_SCHEMA = "rule string, verdict string, rank int, pattern string, tokens array<string>"
TOKEN_BREAK = "[^0-9A-Za-z]+"


def site_rule(verdict: str, host: str, path: str) -> tuple:
    """A rule for a host, its subdomains, and the paths that begin with ``path``.

    Its tokens are whole words that every fitting URL holds; the last word of a path
    may be cut short, so it counts only if a separator follows."""
    whole = re.split(TOKEN_BREAK, host + path)[:-1]
    return f"{host}{path}", verdict, len(host + path), rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", [t for t in whole if t]


def host_word_rule(word: str) -> tuple:
    """A rule for hosts with ``word`` between separators.  It ranks below all site rules."""
    return None, "block", 0, rf"^[^/]*(?<![0-9A-Za-z]){re.escape(word)}(?![0-9A-Za-z])", [word]


def default_rules(spark: SparkSession) -> DataFrame:
    rows = [site_rule(*r) for r in SITE_RULES] + [host_word_rule(w) for w in BLOCKED_HOST_WORDS]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty where the URL is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def url_verdicts(urls: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """(url, host, path, rule, verdict) for each distinct URL of ``urls``, null included.

    Every rule is filed under the one of its tokens that the fewest URLs hold.  The tokens
    of a URL fetch its candidate rules, and only their patterns run.  The fitting rule with
    the highest rank decides (of equals, one that blocks); without one the URL is allowed."""
    host, path = host_and_path(F.col("url"))
    sites = urls.select(F.col(url_col).alias("url")).distinct().select("url", host.alias("host"), path.alias("path"))
    address = F.concat("host", "path")
    tokens = sites.select("url", address.alias("address"), F.explode(F.array_distinct(F.split(address, TOKEN_BREAK))).alias("token"))

    filed = rules.select("*", F.explode("tokens").alias("token"))
    held = (tokens.join(filed.select("token").distinct(), "token", "left_semi")
            .groupBy("token").agg(F.count("*").alias("urls")))
    rarest = F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token"))
    index = (filed.join(held, "token", "left").groupBy("rule", "verdict", "rank", "pattern").agg(rarest.alias("token")))

    best = F.max_by(F.struct("rule", "verdict"), F.struct("rank", "verdict", "rule"))
    fits = (tokens.join(index, "token").where(F.expr("address rlike pattern"))
            .groupBy(F.col("url").alias("fitted")).agg(best.alias("best")))
    return (sites.join(fits, F.col("url").eqNullSafe(F.col("fitted")), "left")
            .select("url", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules for every page."""
    pages = scan_parquet(spark, table_path(folder, "pages")).select("page_id", "url")
    found = url_verdicts(pages, default_rules(spark)).withColumnRenamed("url", "judged")
    return (pages.join(found, F.col("url").eqNullSafe(F.col("judged")))
            .select("page_id", "host", "path", "rule", "verdict"))
