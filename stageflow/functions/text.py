"""Parse and serialize list literals such as ``{"Web Forms",Radio}``, and normalize emails to identify people."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep the JVM's regex engine from recursing once per character of a long list.
_ITEM_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|[^{},"\\]++)'
_LIST_PATTERN = rf"(?s)\A\{{(?:{_ITEM_PATTERN}(?:,{_ITEM_PATTERN})*+)?\}}\z"
# Fast path: the common case, with every item quoted and nothing escaped, needs no per-item processing.
_PLAIN_LIST_PATTERN = r'\A\{"[^"\\]*+"(?:,"[^"\\]*+")*+\}\z'


def is_list_text(text: Column) -> Column:
    """Check whether a string is a list literal: comma-separated items in braces, each double-quoted or unquoted."""
    return text.rlike(_LIST_PATTERN)


def decode_list(text: Column) -> Column:
    """Parse a list literal into an array, preserving order; null if malformed. An unquoted ``NULL`` is a null item."""

    def unquote(item: Column) -> Column:
        unquoted = substring(item, 2, length(item) - 2)
        unescaped = regexp_replace(unquoted, r"(?s)\\(.)", "$1")
        return (
            when(item.contains("\\"), unescaped)
            .when(item.startswith('"'), unquoted)
            .when(item != "NULL", item)
        )

    items = regexp_extract_all(text, lit(f"(?s){_ITEM_PATTERN}"), 0)
    plain_items = regexp_extract_all(text, lit('"([^"]*+)"'))
    return when(text.rlike(_PLAIN_LIST_PATTERN), plain_items).when(
        is_list_text(text), transform(items, unquote)
    )


def encode_list(items: Column) -> Column:
    """Serialize an array as a list literal with every non-null item quoted. The inverse of ``decode_list``."""

    def quote(item: Column) -> Column:
        for special_char in ("\\", '"'):
            item = replace(item, lit(special_char), lit("\\" + special_char))
        return concat(lit('"'), item, lit('"'))

    return concat(lit("{"), array_join(transform(items, quote), ",", "NULL"), lit("}"))


def sorted_distinct_items(items: Column) -> Column:
    """Return the distinct non-null, non-empty items of an array, sorted."""
    return sort_array(array_except(items, expr("array('', NULL)")))


def person(email: str) -> Column:
    """Normalize an email into a person key: trim spaces, lowercase ASCII letters and return null if empty."""
    return expr(
        f"translate(nullif(trim({email}), ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
