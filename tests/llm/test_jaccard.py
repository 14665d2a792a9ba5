"""Tests for near-duplicate grouping, using brute-force pairwise comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from stageflow.llm import jaccard
from stageflow.llm.arrays import sizes_to_offsets, offsets_to_row_indices
from stageflow.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from stageflow.llm.signatures import enumerate_signatures
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    enforce_max_block_size,
    random_text,
    spaced,
)
from tests.support.compare import assert_same_rows, collect_records


def brute_force_components(rows, percent):
    shingle_sets = []
    for doc_id, text in rows:
        words = spaced(text)
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[start : start + 5])
                    for start in range(max(1, len(words) - 4))
                    if words
                },
            )
        )
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        if (
            left
            and component[a] != component[b]
            and 100 * len(left & right) >= percent * len(left | right)
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                node: low if root == high else root for node, root in component.items()
            }
    return [
        {"doc_id": n, "n_shingles": len(shingles), "component_id": component[n]}
        for n, shingles in shingle_sets
    ]


@pytest.mark.parametrize("percent", [30, 80, 95, 100])
def test_sets_at_threshold_share_a_signature_for_any_frequency_order(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 200), *rng.integers(200, 3000, 100)]:
        elements = rng.integers(2**64, size=union_size, dtype=np.uint64)
        diff_size = union_size * (100 - percent) // 100
        for num_left_only in (0, diff_size // 2):
            left = elements[: union_size - diff_size + num_left_only]
            right = elements[num_left_only:]
            signatures = enumerate_signatures(
                np.append(left, right),
                sizes_to_offsets([len(left), len(right)]),
                percent,
            )
            _, inverse, counts = np.unique(
                signatures.values, return_inverse=True, return_counts=True
            )
            set_ids = signatures.sets[offsets_to_row_indices(signatures.offsets)]
            for frequencies in (counts, rng.integers(1, 9, len(counts))):
                selected = signatures.needed(frequencies[inverse])
                assert set(signatures.values[selected & (set_ids == 0)]) & set(
                    signatures.values[selected & (set_ids == 1)]
                )


@pytest.mark.parametrize(("percent", "chunk_sets"), [(80, 1024), (80, 4), (50, 16)])
def test_groups_match_brute_force_components(spark, percent, chunk_sets):
    rng = random.Random(10)
    base_text = random_text(rng, 150)
    shared_prefix = random_text(rng, 60)
    long_text = random_text(rng, 6000)
    word_stream = random_text(rng, 400).split()
    numbered_words = [f"w{n}" for n in range(14)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two three four",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 100),
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 6)) for _ in range(80)]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(2, 30))}" for _ in range(40)
    ]
    texts += [" ".join(word_stream[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(numbered_words[:end]) for end in (8, 9, 12, 14)]
    rng.shuffle(texts)
    rows = [(n * 2**40 - 7, text) for n, text in enumerate(texts)]
    rows += rows[:5]
    groups_df = near_duplicate_groups(
        documents(spark, [*rows, (None, base_text)]), percent, chunk_sets=chunk_sets
    )
    assert_same_rows(groups_df, brute_force_components(rows, percent))


def test_avoids_pairwise_comparison_of_templated_pages(spark, monkeypatch):
    def make_page(name, num_unique_words):
        return " ".join(
            [
                *(f"template{n}" for n in range(104)),
                *(f"{name}.{n}" for n in range(num_unique_words)),
            ]
        )

    def counting_verify(tiles, *args):
        verify_row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    verify_row_counts = []
    original_verify = jaccard._verify
    monkeypatch.setattr(jaccard, "_verify", counting_verify)
    # The template has 100 shingles, so two pages match if they have at most 25 non-template words combined.
    rows = [(n, make_page(n, 13 + n % 5)) for n in range(300)] + [
        (300, make_page(300, 11)),
        (300, make_page("again", 24)),
    ]
    expected = brute_force_components(rows, 80)
    assert sum(row["component_id"] == 0 for row in expected) == 122
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), chunk_sets=8), expected
    )
    assert len(verify_row_counts) == 2 and sum(verify_row_counts) < 4 * len(rows)


def test_deduplication_keeps_smallest_id_per_group(spark):
    docs_df = documents(spark, [(3, "a b"), (2, "A  b"), (4, ""), (5, None), (6, "c")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns,
        sorted(row.doc_id for row in deduplicated_df.collect()),
    ) == (docs_df.columns, [2, 4, 5, 6])


def test_texts_with_same_id_belong_to_same_component(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, ""), (4, "c")]
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)), brute_force_components(rows, 80)
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_identical_rows_are_deduplicated_before_block_processing(spark, monkeypatch):
    enforce_max_block_size(monkeypatch, jaccard, 10)
    expected_rows = [
        (1, "a b c d e f"),
        (3, "one text"),
        (3, "another text"),
        (4, None),
        (None, "x"),
        (None, "x"),
    ]
    docs_df = documents(
        spark,
        [*expected_rows, *[(1, "a b c d e f"), (2, "a b c d e f"), (4, None)] * 2000],
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), collect_records(documents(spark, expected_rows))
    )
