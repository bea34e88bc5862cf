"""URL filtering against host and path rules by hashed expressions.

A rule such as `example.org/es/` covers a host with all its subdomains and the
paths that start with its path.  Each URL is expanded into the host-suffix and
path-prefix expressions that some rule's shape (labels in its host, characters
in its path) can match.  Expressions meet rules in an equi-join on a short hash
prefix; the full digest then confirms the match, and the longest rule wins (of
equally long ones that with the longer host).

The join is left to adaptive execution: a short rule list is broadcast, and
beyond the session's threshold the rules are shuffled, with frequent hosts
split as skew.  Expressions of a URL are made once per distinct URL.

Defined results: a null URL or one without `://` has an empty host and path and
matches no rule; a URL that no rule covers gets the default verdict; repeated
pages are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_HEX = 8  # hex digits: a 32-bit hash prefix


@dataclass(frozen=True)
class UrlRule:
    """A host with its subdomains and a path prefix, e.g. `example.org/es/`."""

    pattern: str
    verdict: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return self.pattern[len(self.host):]


def url_host(url: Column) -> Column:
    """After the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_table(spark, rules: list[UrlRule]) -> DataFrame:
    """Rules with the digest of their expression."""
    rows = [(r.pattern, r.verdict, r.host, r.path) for r in rules]
    table = spark.createDataFrame(rows, "rule string, rule_verdict string, rule_host string, rule_path string")
    digest = F.sha2(F.concat("rule_host", F.lit("\n"), "rule_path"), 256)
    return table.select(
        "rule", "rule_verdict", F.length("rule_host").alias("host_length"),
        digest.alias("rule_digest"), F.substring(digest, 1, PREFIX_HEX).alias("hash_prefix"),
    )


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """The packed input rows with host, path, the rule that decides (or null) and the verdict."""
    spark = pages.sparkSession
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    labels = F.split("host", r"\.")
    expressions = F.array(*(
        F.when(
            (F.size(labels) >= n) & (F.length("path") >= size),
            F.concat(F.substring_index("host", ".", -n), F.lit("\n"), F.substring("path", 1, size)),
        )
        for n, size in shapes
    )) if shapes else F.array().cast("array<string>")
    parsed = lambda df: df.withColumns({"host": url_host(F.col("judged_url")), "path": url_path(F.col("judged_url"))})
    known = rule_table(spark, rules)
    decided = (
        parsed(pages.select(F.col(url).alias("judged_url")).where(F.col(url).isNotNull()).distinct())
        .where(F.col("host") != "")
        .select("judged_url", F.explode(F.array_compact(expressions)).alias("expression"))
        .select("judged_url", F.sha2("expression", 256).alias("digest"))
        .withColumn("hash_prefix", F.substring("digest", 1, PREFIX_HEX))
        .join(known, "hash_prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("judged_url")
        .agg(F.max(F.struct(F.length("rule").alias("size"), "host_length", "rule", "rule_verdict")).alias("best"))
    )
    rows = pages.select(F.struct("*").alias("row"), F.col(url).alias("judged_url"))
    return parsed(rows.join(decided, "judged_url", "left")).select(
        "row", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )


def allowed_pages(pages: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """The input rows, unchanged, whose URL may be used."""
    return judge_urls(pages, rules, url, default).where(F.col("verdict") == "allow").select("row.*")
