"""Judge URLs by allow and block rules on hosts and path prefixes.

Each URL is expanded into expressions, a suffix of its host joined to a prefix
of its path, in the shapes that the rules have.  Expressions meet rules in an
equi-join on the first four bytes of their SHA-256 digests; the full digest
confirms a hit, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, stored

#: The rules of the registered job.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest_keys(expression: Column) -> list[Column]:
    digest = F.sha2(expression, 256)
    return [F.substring(digest, 1, 8).alias("short_digest"), digest.alias("digest")]


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Rules with their digests and shape; a rule given as both allow and block blocks, null rules are left out."""
    path = F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)")
    host = F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER)
    return (
        rules.where("rule IS NOT NULL AND verdict IN ('allow', 'block')")
        .groupBy("rule")
        .agg(F.max("verdict").alias("rule_verdict"))
        .select(
            "rule",
            "rule_verdict",
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
            *_digest_keys(F.concat(host, path)),
        )
    )


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", keep: tuple[str, ...] = (), default: str = "allow") -> DataFrame:
    """One row per input row: the ``keep`` columns, host, path, rule and verdict.

    ``rules`` has (rule, verdict).  A rule such as ``example.org/en/`` fits its
    host and all subdomains when the URL's path starts with the rule's path.
    The longest fitting rule wins, then the one with more host labels.  URLs
    that no rule fits, null URLs and texts without ``://`` get a null rule and
    the ``default`` verdict.  Repeated rows stay repeated; other columns of
    ``urls`` are not read.

    Only distinct (host, path) pairs are expanded and matched, so a page or
    host with many rows costs no more than one.  Their verdicts are written
    before they are joined back, so that Spark knows their size and can split
    the rows of a pair that is very common.
    """
    ruled = prepare_rules(rules)
    judged = urls.select(*keep, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    shapes = ruled.agg(F.collect_set(F.struct("labels", "path_length")).alias("shapes"))
    expanded = (
        judged.select("host", "path")
        .distinct()
        .withColumn("parts", F.split("host", r"\."))
        .withColumn("shape", F.explode(shapes.scalar()))
        .where("shape.labels <= size(parts) AND shape.path_length <= length(path)")
        .withColumn("expression", F.expr("concat(array_join(slice(parts, -shape.labels, shape.labels), '.'), substr(path, 1, shape.path_length))"))
        .select("host", "path", *_digest_keys(F.col("expression")))
    )
    hits = expanded.alias("e").join(ruled.alias("r"), "short_digest").where("e.digest = r.digest")
    best = hits.groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "rule_verdict"), F.struct(F.length("rule"), "labels", "rule")).alias("best")
    )
    return judged.join(stored(best, "verdicts"), ["host", "path"], "left").select(
        *keep, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Verdict on the URL of every page under ``RULES``."""
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, location, "pages"), rules, keep=("page_id",))
