"""Allow or block URLs by the longest matching rule, using Bloom filter cascades.

A URL's candidate rule keys each combine a host suffix with a path prefix. One cascade, built over
the candidate keys of all URLs, tests whether a key is a rule. A second tests whether a rule blocks.
URLs are then evaluated without a shuffle, so hot hosts cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    isnull,
    left,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from ledgermart.errors import SettingError
from ledgermart.llm import text as T
from ledgermart.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    CascadeTooLargeError,
    build_cascade,
)
from ledgermart.operators.skew import lookup
from ledgermart.operators.staging import stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    unlisted: str = ALLOW,
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return each input row's key, `host`, `path`, best matching `rule` (or null) and `verdict`.

    `rules` has a `host`, a `path` that is empty or starts with "/", and a `verdict`. A rule matches
    its host and all subdomains by path prefix. The longest match wins, with ties broken by the
    longer host; a rule listed with both verdicts blocks. Unmatched URLs get the `unlisted` verdict,
    as do URLs that are null or lack "://", which have an empty host and path.

    Falls back to a join, with identical results, if a cascade would exceed `max_cascade_bytes`.
    """
    unique_rules, max_labels, path_lengths = _validate_rules(rules)
    host, path = (
        regexp_extract(T.null_as_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        col(key).alias("id"), T.ascii_lower(host).alias("host"), path.alias("path")
    )
    urls_with_keys = parsed.withColumn(
        "keys", _candidate_rule_keys(max_labels, path_lengths)
    )
    try:
        matched = _match_by_cascade(urls_with_keys, unique_rules, max_cascade_bytes)
    except CascadeTooLargeError:
        matched = _match_by_join(urls_with_keys, unique_rules)
    verdict = when(isnull("rule"), unlisted).when(col("blocks"), BLOCK).otherwise(ALLOW)
    return matched.select(
        col("id").alias(key), "host", "path", "rule", verdict.alias("verdict")
    )


def _validate_rules(rules: DataFrame) -> tuple[DataFrame, int, list[int]]:
    """Return validated, deduplicated rules (`key`, `blocks`), max host labels and path lengths."""
    host = T.ascii_lower("host")
    path = T.null_as_empty("path")
    verdict = col("verdict")
    is_valid = host.rlike("^[^/]+$") & path.rlike("^(/|$)") & verdict.isin(ALLOW, BLOCK)
    max_labels, path_lengths, invalid_rule = rules.agg(
        F.max(size(split(host, r"\."))),
        collect_set(length(path)),
        F.min(when(~is_valid.eqNullSafe(True), struct("host", "path", "verdict"))),
    ).first()
    if invalid_rule:
        raise SettingError(f"Not a usable URL rule: {tuple(invalid_rule)}")
    unique_rules = rules.groupBy(concat(host, path).alias("key")).agg(
        bool_or(verdict == BLOCK).alias("blocks")
    )
    return stage(unique_rules), max_labels or 1, sorted(path_lengths) or [0]


def _candidate_rule_keys(max_labels: int, path_lengths: Sequence[int]) -> Column:
    """Return a URL's candidate keys for the given host depth and path lengths, best match first."""

    def build_domain_keys(domain: Column) -> Column:
        def build_ranked_key(path_length: Column) -> Column:
            key = concat(domain, left("path", path_length))
            return struct(length(key), length(domain), key.alias("key"))

        return transform(lit(list(path_lengths)), build_ranked_key)

    domains = (
        substring_index("host", ".", -count) for count in range(1, max_labels + 1)
    )
    ranked_keys = flatten(transform(array(*domains), build_domain_keys))
    return array_distinct(sort_array(ranked_keys, asc=False)["key"])


def _match_by_cascade(
    urls: DataFrame, unique_rules: DataFrame, max_bytes: int
) -> DataFrame:
    rule_cascade = build_cascade(
        unique_rules, urls.select(explode("keys").alias("key")), max_bytes
    )
    block_cascade = build_cascade(unique_rules.where("blocks"), unique_rules, max_bytes)
    matched = urls.withColumn("rule", get(F.filter("keys", rule_cascade.contains), 0))
    return matched.withColumn("blocks", block_cascade.contains(col("rule")))


def _match_by_join(urls: DataFrame, unique_rules: DataFrame) -> DataFrame:
    distinct_key_arrays = stage(urls.select("keys").distinct())
    candidates = distinct_key_arrays.select(
        "keys", posexplode("keys").alias("rank", "key")
    )
    best_matches = (
        lookup(candidates, unique_rules, ["key"], spread_by="keys", how="inner")
        .groupBy("keys")
        .agg(
            min_by("key", "rank").alias("rule"),
            min_by("blocks", "rank").alias("blocks"),
        )
    )
    return lookup(urls, stage(best_matches), ["keys"], spread_by="id")
