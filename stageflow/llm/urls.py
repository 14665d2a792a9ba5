"""URL filtering with host and path rules and a blocklist of any size.

The blocklist is summarised in a blocked Bloom filter (Putze, Sanders and Singler, 2007) of bounded size. The filter
rules out nearly all URLs without a shuffle. Only candidate matches are shuffled, for an exact join against the
blocklist that removes false positives. This module uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
)

from stageflow.operators.joins import lookup_join
from stageflow.sources.scratch import materialize

# A block is one cache line of eight 64-bit words. Each URL sets one bit per word.
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters, which do not affect the page a URL points to.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Blocklist:
    """Distinct canonical URLs and their Bloom filter of ``blocks`` blocks, stored as one row per non-empty block."""

    addresses: DataFrame
    bloom: DataFrame
    blocks: int


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strip the scheme, user info, ``www.``, default port, trailing dot of the host, repeated and trailing slashes,
    tracking parameters and fragment, and sort the remaining query parameters.
    """
    host = regexp_replace(
        url_host(url), r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )
    path = regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def build_blocklist(
    blocked_urls: DataFrame, bits_per_url: int = 16, max_blocks: int = 1 << 20
) -> Blocklist:
    """Build a blocklist from the ``url`` column, dropping duplicates and URLs without a host.

    The Bloom filter has at most ``max_blocks`` blocks of 64 bytes, which bounds the broadcast size. Beyond that,
    a larger list only sends more false positives to the exact join.
    """
    canonical_urls = materialize(
        blocked_urls.select(canonical_url(col("url")).alias("canonical"))
        .dropna()
        .distinct()
    )
    num_blocks = min(
        max(1, ceil(canonical_urls.count() * bits_per_url / _BLOCK_BITS)), max_blocks
    )
    word_aggs = (
        bit_or(_bloom_bit_mask(i)).alias(f"word_{i}") for i in range(_WORDS_PER_BLOCK)
    )
    return Blocklist(
        canonical_urls,
        materialize(
            _with_bloom_hashes(canonical_urls, num_blocks)
            .groupBy("block")
            .agg(*word_aggs)
        ),
        num_blocks,
    )


def probe_bloom_filter(urls: DataFrame, blocklist: Blocklist) -> DataFrame:
    """Add ``may_be_listed``, which is true for every blocklisted ``canonical`` URL and a few false positives."""
    bit_checks = (
        col(f"word_{i}").bitwiseAND(_bloom_bit_mask(i)) != 0
        for i in range(_WORDS_PER_BLOCK)
    )
    joined_df = _with_bloom_hashes(urls, blocklist.blocks).join(
        broadcast(blocklist.bloom), "block", "left"
    )
    is_hit = reduce(and_, bit_checks, col("canonical").isNotNull())
    return joined_df.select(
        *urls.columns, is_hit.eqNullSafe(True).alias("may_be_listed")
    )


def classify_urls(
    pages: DataFrame, blocklist: Blocklist, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Classify each URL, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical`` and ``listed``.

    The longest matching rule applies, and block rules win ties. If no rule matches, a URL is blocked when its
    ``canonical`` form is blocklisted. A URL that is null or lacks ``://`` has an empty host and path and is allowed.
    Each row is classified independently, even if its id is null or duplicated. Other columns are ignored.
    """
    url = col("url")
    url_parts = [
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical"),
    ]
    probed_df = probe_bloom_filter(pages.select("page_id", *url_parts), blocklist)
    unlisted_df = probed_df.filter("NOT may_be_listed").withColumn("listed", lit(False))
    lookup_df = blocklist.addresses.withColumn("listed", lit(True)).hint("shuffle_hash")
    verified_df = lookup_join(
        probed_df.filter("may_be_listed"), lookup_df, "canonical"
    ).fillna({"listed": False})

    matched_rule = _best_matching_rule(rules)
    verdict = coalesce(matched_rule[1], expr("if(listed, 'block', 'allow')"))
    return unlisted_df.unionByName(verified_df).select(
        "page_id",
        "host",
        "path",
        matched_rule[0].alias("rule"),
        verdict.alias("verdict"),
        "canonical",
        "listed",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _with_bloom_hashes(urls: DataFrame, num_blocks: int) -> DataFrame:
    block = pmod(xxhash64(lit("block"), "canonical"), lit(num_blocks))
    return urls.withColumns(
        {"block": block, "bits": xxhash64(lit("bits"), "canonical")}
    )


def _bloom_bit_mask(word_index: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftrightunsigned(bits, {6 * word_index}) & 63))")


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``[name, verdict]`` for the highest-priority matching rule, or null if none matches."""
    cases = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict == "allow", rule.name),
        )
    ]
    return coalesce(*cases, lit(None).cast("array<string>"))
