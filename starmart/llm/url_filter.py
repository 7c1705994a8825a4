"""URL filtering with a small set of host and path rules and a blocklist of any size.

The blocklist holds individual URLs in canonical form. A Bloom filter rules out nearly all unlisted URLs without a
shuffle. Only the remaining candidates are hash-joined with the blocklist to remove false positives.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from starmart.llm.bloom import BITS_PER_KEY, MAX_BYTES, BlockedBloomFilter
from starmart.llm.columns import text_or_empty, with_struct_fields
from starmart.operators.frames import unique_column_name
from starmart.operators.joins import lookup_join
from starmart.operators.skew import is_broadcastable
from starmart.sources.scratch import materialize

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that track a visitor and do not change the page.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|fbclid|gclid|msclkid|ref)(=|\z)"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and all its subdomains, applied to paths starting with `path`."""

    host: str
    path: str
    verdict: Literal["allow", "block"]


def _part(url: Column | str, group: int) -> Column:
    return regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased.

    Returns an empty string if the URL is null or has no `://`.
    """
    return translate(_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, `www.`, default port, trailing dot or slash, fragment and tracking parameters, and
    sorts the remaining query parameters.
    """
    host = regexp_replace(
        substring_index(url_host(url), "@", -1), r"^www\.|\.?(:80|:443)?\z", ""
    )
    params = F.filter(
        split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return concat(
        nullif(host, lit("")), concat_ws("?", rtrim(url_path(url), lit("/")), query)
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def build_result(name: str | None, verdict: str | None) -> Column:
        return struct(
            lit(name).cast("string").alias("rule"),
            lit(verdict).cast("string").alias("verdict"),
        )

    def apply_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(is_match, build_result(rule.host + rule.path, rule.verdict))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    return coalesce(*map(apply_rule, sorted_rules), build_result(None, None))


def with_blocklist_flag(
    df: DataFrame,
    blocklist: DataFrame,
    url_col: str = "url",
    bits_per_key: int = BITS_PER_KEY,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add `canonical_url` and a `listed` flag, true if it matches a canonicalized URL in the blocklist's first column.

    The result is exact for any Bloom filter size. Null, hostless and duplicate blocklist entries have no effect.
    """
    entries = (
        blocklist.select(canonical_url(blocklist[0]).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    entries = materialize(entries, "blocklist")
    canonicalized = with_struct_fields(
        df.drop("listed"), struct(canonical_url(url_col).alias("canonical_url"))
    )
    probed = BlockedBloomFilter.of(entries, bits_per_key, max_bytes).probe(
        canonicalized, "canonical_url", "listed"
    )

    join_key = unique_column_name("key", probed)
    candidates = (
        probed.filter("listed")
        .drop("listed")
        .withColumn(join_key, col("canonical_url"))
    )
    lookup = entries.select(
        col("canonical_url").alias(join_key), lit(True).alias("listed")
    )
    verified = lookup_join(
        candidates,
        lookup if is_broadcastable(lookup) else lookup.hint("shuffle_hash"),
        [join_key],
    ).drop(join_key)
    return probed.filter("NOT listed").union(
        verified.withColumn("listed", col("listed").isNotNull())
    )


def classify_urls(
    df: DataFrame, rules: Sequence[UrlRule], blocklist: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Add or replace the `with_blocklist_flag` columns, plus `host`, `path`, `rule` and `verdict`.

    The longest matching rule sets the verdict, and `block` takes precedence in a tie. If no rule matches, a URL is
    blocked if it is on the blocklist. A null or empty URL, or one without `://`, has an empty host and path and is
    allowed. URLs are compared without truncation. Duplicate rows are preserved, and empty input gives empty output.
    """
    flagged = with_blocklist_flag(df, blocklist, url_col)
    parsed = with_struct_fields(
        flagged,
        struct(url_host(url_col).alias("host"), url_path(url_col).alias("path")),
    )
    classified = with_struct_fields(
        parsed, _match_longest_rule(col("host"), col("path"), rules)
    )
    return classified.withColumn(
        "verdict", coalesce("verdict", when(col("listed"), "block").otherwise("allow"))
    )
