"""URL filter: which allow or block rule decides about each URL.

A rule names a host and the start of a path. Every URL is expanded into the
expressions a rule could be written as: each suffix of its host with each
start of its path that has the length of some rule's path. Expressions and
rules meet on the first four bytes of their SHA-256 digest; the full digest
confirms a hit, and the longest confirmed rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resale_analytics.llm.shared import free_name

#: Hex digits of the digest that the join compares first (four bytes).
SHORT = 8
#: Separates host and path before hashing; neither part can contain it after parsing.
JOINT = "#"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path start), as a table."""
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(verdict).alias("verdict"), F.lit(host).alias("host"), F.lit(path).alias("path"))
        for verdict, host, path in rules])))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has the columns verdict, host and path. A rule fits its host and
    all subdomains when the URL's path starts with the rule's. The rule with
    the longest host and path together wins, then the longer host, then the
    rule that sorts last. Without a fitting rule, ``rule`` is null and the
    verdict is ``default``. A null URL, or one without ``://``, has an empty
    host and path, which only a rule with an empty host fits. Repeated rows
    each get their own result; an input column whose name is taken by a new
    one is dropped.
    """
    rules = rules.select("verdict", F.lower("host").alias("host"), "path").dropna().distinct()
    starts = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())  # as many as a path has lengths
    added = ("host", "path", "rule", "verdict")
    kept = [c for c in urls.columns if c == url or c.lower() not in added]
    row, whole = free_name("row", kept), free_name("whole", kept)
    parsed = urls.select(F.struct(*kept).alias(whole), url_host(F.col(url)).alias("host"),
                         url_path(F.col(url)).alias("path"), F.monotonically_increasing_id().alias(row))

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in starts]).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(
        lengths, lambda n: F.sha2(F.concat(s, F.lit(JOINT), F.substring(F.col("path"), F.lit(1), n)), 256))))
    tried = parsed.withColumn("digest", F.explode_outer(expressions))

    listed = (rules.withColumn("listed", F.sha2(F.concat("host", F.lit(JOINT), "path"), 256))
              .select(F.substring("listed", 1, SHORT).alias("short"), "listed",
                      F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("of_host"),
                               F.concat("host", "path").alias("rule"), "verdict").alias("hit")))
    met = tried.join(listed, F.substring("digest", 1, SHORT) == F.col("short"), "left")
    confirmed = F.when(F.col("digest") == F.col("listed"), F.col("hit"))
    # The expressions of a row stand together, so each task sends one row for each URL.
    best = met.groupBy(row).agg(F.first(whole).alias(whole), F.first("host").alias("host"),
                                F.first("path").alias("path"), F.max(confirmed).alias("hit"))
    return best.select(f"{whole}.*", "host", "path", F.col("hit.rule").alias("rule"),
                       F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))
