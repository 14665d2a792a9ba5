"""Tests for greedy string tiling, using a brute-force search over all pairs of start positions as the reference."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stageflow.llm.arrays import mix64
from stageflow.llm.decontamination import drop_contaminated, find_contamination
from stageflow.llm.tiling import greedy_string_tiling
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    table,
)
from tests.support.compare import assert_same_rows, collect_records


def reference_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        best = (0, 0, 0)
        for p, t in (
            (p, t)
            for p, pattern_token in enumerate(pattern)
            for t, text_token in enumerate(text)
            if pattern_token == text_token
        ):
            length = 0
            while (
                p + length < len(pattern)
                and t + length < len(text)
                and pattern[p + length] == text[t + length]
            ):
                length += 1
            best = (p, t, length) if length > best[2] else best
        p, t, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        pattern[p : p + length], text[t : t + length] = ["<item>"] * length, [
            "<text>"
        ] * length


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_tiles_are_longest_non_overlapping_matches(pattern, text, min_match):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert greedy_string_tiling(*hashed, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


def test_contamination_matches_brute_force_tiling(spark):
    rng = random.Random(11)
    template = "which of the following is the right answer"
    items = [random_text(rng, 30) for _ in range(4)] + [
        f"{template} {random_text(rng, n)}" for n in range(2, 22)
    ]
    items += ["short item", "again " * 12, None, "?!"]
    words = items[0].split()
    texts = [
        *EDGE_CASE_TEXTS,
        template,
        "a Short, ITEM!",
        "short other item",
        f"{random_text(rng, 3000)} {items[1].upper()}",
    ]
    texts += [
        " ".join([*words[20:], "and", *words[10:20], *words[:10]]),
        " ".join(words[:14]),
        " ".join(words[:15]),
    ]
    texts += [
        " ".join(words[:8] * 4),
        *(apply_random_edits(rng, item, rng.randint(0, 4)) for item in items[:24]),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            pattern, tokens = (
                re.findall(r"[^\W_]+", (raw_text or "").lower())
                for raw_text in (item, text)
            )
            covered = (
                sum(
                    tile[2]
                    for tile in reference_greedy_tiling(
                        pattern, tokens, min(5, len(pattern))
                    )
                )
                if pattern
                else 0
            )
            if covered and covered / len(pattern) >= 0.5:
                expected.append(
                    {
                        "doc_id": doc_id,
                        "item_id": item_id,
                        "coverage": covered / len(pattern),
                    }
                )
    duplicated_inputs = documents(spark, [*enumerate(texts)] * 2), benchmark(
        spark, [*enumerate(items)] * 2
    )
    matches_df = find_contamination(*duplicated_inputs, min_item_words=1)
    assert_same_rows(matches_df.select("doc_id", "item_id", "coverage"), expected)


def test_tiles_include_document_character_offsets(spark):
    benchmark_df = benchmark(spark, [(None, "a b c d e f g h i j"), (1, "clean")])
    docs_df = documents(
        spark, [(1, "Ü: F g h i j. Then a b c, d e"), (2, "clean"), (None, "a b c d e")]
    )
    tiles_by_id = {
        row["doc_id"]: row["tiles"]
        for row in collect_records(find_contamination(docs_df, benchmark_df))
    }
    assert [tuple(tile.values()) for tile in tiles_by_id[1]] == [
        (0, 5, 19, 29),
        (5, 5, 3, 12),
    ] and None in tiles_by_id
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        collect_records(docs_df.filter("doc_id IS DISTINCT FROM 1")),
    )


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).isEmpty()
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a b c d")])
    ).isEmpty()
