"""Judging URLs by host and path rules, as look-up services for unsafe sites do.

Every URL is expanded into the (host suffix, path prefix) expressions that a rule could name. These
meet the rules in an equi-join on a short hash prefix, and the full digest confirms each match.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _AFTER_SCHEME, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains where the
    URL's path starts with the rule's. The longest fitting rule wins; of equally long ones the one with
    the longer host, then ``block`` before ``allow``. ``rule`` is its host and path, NULL where none fits; the
    verdict is then ``default``. A NULL URL, or one without ``://``, has an empty host and path, so no rule
    fits. Columns of ``pages`` with one of the four new names are replaced; repeated rows stay.

    Each distinct host and path is judged once, so a URL that fills a third of the table costs one row.
    Only the lengths of the rules' paths, at most as many as a URL has characters, reach the driver.
    """
    rules = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.col("verdict").alias("rule_verdict"), F.length("path").alias("path_length")
    )
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect() if r[0] is not None)
    digests = rules.select(
        F.sha2("rule", 256).alias("rule_digest"),
        F.struct(F.length("rule").alias("length"), "host_length", (F.col("rule_verdict") == "block").alias("blocks"), "rule", F.col("rule_verdict").alias("verdict")).alias("found"),
    ).withColumn("prefix", F.substring("rule_digest", 1, _PREFIX_DIGITS))

    parted = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    judged = (
        parted.select("host", "path").where("host != ''").distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"))
        .select("host", "path", F.explode(F.transform(prefixes, lambda p: F.sha2(F.concat("suffix", p), 256))).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, _PREFIX_DIGITS))
        .join(digests, "prefix")
        .where("digest = rule_digest")
        .groupBy("host", "path").agg(F.max("found").alias("found"))
    )
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return parted.join(judged, ["host", "path"], "left").select(
        *(parted[c] for c in kept), "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    )
