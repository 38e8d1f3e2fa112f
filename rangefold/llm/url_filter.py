"""Allow or block pages by host and path rules, using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains: "org.example." is a prefix of
"org.example.blog.". One prefix join finds the rule hosts that match a page, and a second finds
the longest matching path for each of those hosts. Neither side has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode_outer,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    try_element_at,
)

from rangefold.llm.columns import ascii_lower, let, null_to_empty
from rangefold.llm.sweep import prefix_join
from rangefold.scratch import settled
from rangefold.sources.tables import create_literal_df, table_path

RULE_SCHEMA = "verdict string, host string, path string"
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@settled
def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Return page_id, host, path, rule and verdict for each row of `pages` (page_id, url).

    The host runs from the first "://" to the next "/", "?" or "#" and is ASCII-lowercased; the
    path continues up to "?" or "#". Both are empty for a null URL or one without "://".

    A row of `rules` (verdict, host, path) matches its host and all subdomains if its path is a
    prefix of the page's path. The rule with the longest host plus path takes precedence, with ties
    broken by the longer host. If no rule matches, `rule` is null and the verdict is `default`.

    A rule without a host or verdict is ignored, and one without a path matches every path. If
    duplicate rules conflict, "block" overrides "allow". Duplicate pages and null ids are preserved,
    and other columns are not read.
    """
    rules = _normalise_rules(rules)
    host = let(
        null_to_empty(regexp_extract("url", _HOST_AND_PATH_PATTERN, 1)), ascii_lower
    )
    path = null_to_empty(regexp_extract("url", _HOST_AND_PATH_PATTERN, 2))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))

    host_matches = prefix_join(
        parsed.select(_host_key("host").alias("key"), struct("*").alias("point")),
        rules.select(
            col("host_key").alias("key"), col("host_key").alias("prefix")
        ).distinct(),
    )
    # A page with no matching host is kept, with a key that starts with "/" and so matches no rule.
    per_host = host_matches.select(
        "serial", "point.*", explode_outer("stack").alias("host_key")
    )
    page_cols = ["serial", "page_id", "host", "path"]
    path_matches = prefix_join(
        per_host.select(_path_key().alias("key"), struct(*page_cols).alias("point")),
        rules.select(_path_key().alias("key"), _ranked_rule().alias("prefix")),
    )
    candidates = path_matches.select(
        "point.*", try_element_at("stack", lit(-1)).alias("fit")
    )
    best_matches = candidates.groupBy(*page_cols).agg(F.max("fit").alias("fit"))
    verdict = coalesce("fit.verdict", lit(default)).alias("verdict")
    return best_matches.select("page_id", "host", "path", "fit.rule", verdict)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching site rule and the allow/block verdict for each page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return judge_urls(pages, create_literal_df(spark, SITE_RULES, RULE_SCHEMA))


def _normalise_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter((col("host") != "") & col("verdict").isNotNull())
    deduplicated = valid_rules.groupBy(
        ascii_lower(col("host")).alias("host"), null_to_empty("path").alias("path")
    ).agg(F.max("verdict").alias("verdict"))
    return deduplicated.withColumn("host_key", _host_key("host"))


def _host_key(host_col: str) -> Column:
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit("."))


def _path_key() -> Column:
    return concat(null_to_empty("host_key"), lit("/"), "path")


def _ranked_rule() -> Column:
    rule = concat("host", "path")
    return struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
