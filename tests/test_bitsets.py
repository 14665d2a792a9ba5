"""Tests for bitsets of integers and hashed keys, using Python sets as the reference."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from stageflow.operators import bitsets
from stageflow.sources.dataset import create_summary_df

NUMBERS = [
    -(2**63),
    -65,
    -64,
    -1,
    0,
    0,
    1,
    31,
    32,
    63,
    64,
    2**33,
    2**33 + 63,
    2**63 - 1,
    None,
]


@pytest.mark.parametrize("broadcast_words", [0, 100])
@pytest.mark.parametrize(
    "chosen", [[], [-(2**63), -1, 0, 0, 32, 63, 2**33 + 63, 2**63 - 1, None]]
)
def test_bitset_membership_is_exact_with_broadcast_or_shuffle(
    spark, monkeypatch, chosen, broadcast_words
):
    monkeypatch.setattr(bitsets, "MAX_BROADCAST_WORDS", broadcast_words)
    df, members_df = (
        create_summary_df(spark, [(n,) for n in numbers], "n bigint")
        for numbers in (NUMBERS, chosen)
    )
    bitset = bitsets.BitSet.of(members_df, col("n"))
    expected = set(chosen) - {None}
    assert Counter(bitset.members(df, col("n")).collect()) == Counter(
        (n,) for n in NUMBERS if n in expected
    )
    assert Counter(bitset.others(df, col("n")).collect()) == Counter(
        (n,) for n in NUMBERS if n not in expected
    )
    assert Counter(bitset.mark(df, col("n"), "is_in").collect()) == Counter(
        (n, n in expected) for n in NUMBERS
    )


@pytest.mark.parametrize("types", [("int", "bigint"), ("bigint", "int")])
def test_approx_split_by_keys_finds_all_matches_and_preserves_rows(spark, types):
    rows = [
        (id, name) for id in (None, *range(-50, 50)) for name in (None, "a", "b")
    ] * 2
    keys = [(-1, "a"), (7, None), (None, "b"), (49, "b"), (49, "b")]
    df = create_summary_df(spark, rows, f"id {types[0]}, name string")
    keys_df = create_summary_df(spark, keys, f"id {types[1]}, name string")
    matched, unmatched = (
        Counter(split_df.collect())
        for split_df in bitsets.approx_split_by_keys(df, keys_df)
    )
    assert matched == Counter(row for row in rows if row in keys)
    assert matched + unmatched == Counter(rows)
