"""Tests for tokenization, token attribution and sequence packing, using direct encoding as the reference."""

import os
import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stageflow.llm.attribution import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    with_field_sections,
    with_line_sections,
)
from stageflow.llm.complements import plan_patterns
from stageflow.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    build_packing_manifest,
)
from stageflow.llm.tokens import Encoder, read_tokenizer
from stageflow.session import ROWS_PER_TASK
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, table
from tests.support.compare import assert_same_rows, collect_records

SECTIONS = pa.list_(pa.struct([("name", pa.string()), ("length", pa.int32())]))
FRAGMENTS = [
    *"ab Z9.,'\n\t\r!é日🙂\u00a0\u2003\u3000\u0085\u1680\u205f\x1c\x7f",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_ids_and_spans_match_direct_encoding(encoder, encode, texts):
    ids, offsets = encoder.ids(pa.array(texts))
    spans, _ = encoder.spans(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].tolist() == encode(text).ids
        assert list(map(tuple, spans[start:end].tolist())) == encode(text).offsets


def test_other_tokenizer_types_fall_back_to_direct_encoding():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    ids, _ = Encoder(read_tokenizer(path)).ids(pa.array(["Hello, wide World", ""]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path)
        .encode("Hello, wide World", add_special_tokens=False)
        .ids
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_token_attribution_matches_brute_force(spark, encode, rule):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng, 30) for _ in range(10))]
    lengths = [0, 1, 1, 2, 5, 9, None, -3]
    rows = [
        (n, text, [("s", rng.choice(lengths)) for _ in range(n)])
        for n, text in enumerate(texts)
    ]
    rows += [rows[-1], (None, "no sections at all", None)]
    expected = []
    for doc_id, text, sections in rows:
        text_length, bounds = len(text or ""), []
        for name, length in sections or []:
            start = bounds[-1][2] if bounds else 0
            bounds.append((name, start, min(text_length, start + max(length or 0, 0))))
        if not bounds or bounds[-1][2] < text_length:
            bounds.append((None, bounds[-1][2] if bounds else 0, text_length))
        token_counts, crossing_counts, spans = (
            Counter(),
            Counter(),
            encode(text).offsets,
        )
        for start, end in spans:
            overlaps = +Counter(
                {n: min(end, b) - max(start, a) for n, (_, a, b) in enumerate(bounds)}
            )
            section_by_rule = {
                "first": min(overlaps),
                "last": max(overlaps),
                "majority": max(overlaps, key=overlaps.get),
            }
            for n, overlap in overlaps.items():
                token_counts[n] += (
                    n == section_by_rule[rule]
                    if rule in section_by_rule
                    else overlap / (end - start)
                )
                crossing_counts[n] += len(overlaps) > 1
        expected += [
            {"doc_id": doc_id, "section": n, "name": name, "start": start, "end": end}
            | {
                "n_tokens": float(token_counts[n]),
                "crossing_tokens": crossing_counts[n],
                "document_tokens": len(spans),
            }
            for n, (name, start, end) in enumerate(bounds)
        ]
    assert any(row["crossing_tokens"] for row in expected)
    assert_same_rows(
        attribute_tokens(documents(spark, rows, sections=SECTIONS), rule), expected
    )


def test_builds_sections_from_lines_and_fields(spark):
    lines_df = attribute_tokens(
        with_line_sections(documents(spark, [(1, "a b\n\nc\n"), (2, None)]))
    )
    assert sorted(lines_df.select("doc_id", "start", "end").collect()) == [
        (1, 0, 4),
        (1, 4, 5),
        (1, 5, 7),
        (2, 0, 0),
    ]
    articles_df = documents(spark, [(1, "big world", "Hello")], title=pa.string())
    fields_df = attribute_tokens(
        with_field_sections(articles_df, ["title", "text"], " ")
    )
    assert fields_df.select("name", "n_tokens", "crossing_tokens").collect() == [
        ("title", 1, 1),
        ("text", 2, 1),
    ]
    assert attribute_tokens(with_line_sections(documents(spark, []))).isEmpty()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_plan_packs_every_piece_within_capacity(counts):
    plan = plan_patterns(counts, 40)
    assert (
        Counter(length for pattern in plan.elements() for length in pattern) == counts
    )
    assert all(sum(pattern) <= 40 for pattern in plan)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        free_space.append(
            (free_space.pop(free_space.index(best_fit)) if best_fit else capacity)
            - length
        )
    return len(free_space)


def test_exact_complements_outperform_best_fit_decreasing_at_scale():
    counts = Counter({51: 6, 27: 6, 26: 6, 23: 12})
    assert best_fit_decreasing(counts.elements(), 100) == 11
    assert (
        plan_patterns(
            {length: count * 10**9 for length, count in counts.items()}, 100
        ).total()
        == 9 * 10**9
    )


@pytest.mark.parametrize(("shortest", "longest"), [(1, 1024), (150, 600), (60, 200)])
def test_plan_is_no_worse_than_best_fit_decreasing_on_random_lengths(shortest, longest):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, 2000).tolist()
    assert plan_patterns(Counter(lengths), 1024).total() <= best_fit_decreasing(
        lengths, 1024
    )


def test_packed_sequences_preserve_all_document_tokens(spark, encode, configure):
    configure(ROWS_PER_TASK, 40)
    rng = random.Random(2)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(rng, 9000),
                *(random_text(rng, rng.randint(1, 40)) for _ in range(300)),
            ]
        )
    )
    rows += [rows[-1], (None, "without an id")]
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), capacity=64), capacity=64
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in collect_records(assemble_sequences(packed_df))
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= 1.01 * ceil(sum(map(len, sequences.values())) / 64)

    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        ids = [*encode(text).ids, 2]
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected[
                doc_id, piece, max(0, end - 64), tuple(ids[max(0, end - 64) : end])
            ] += 1
    for row in collect_records(packed_df):
        ids = sequences[row["sequence_id"]][
            row["offset"] : row["offset"] + row["length"]
        ]
        actual[row["doc_id"], row["piece"], row["start"], tuple(ids)] += 1
    assert actual == expected


def test_manifest_has_checksums_and_contiguous_offsets(spark, encode):
    manifest = collect_records(
        build_packing_manifest(
            documents(spark, enumerate(["a b c", None, "a b c"]))
        ).orderBy("offset")
    )
    sequence_lengths = defaultdict(int)
    for row in manifest:
        ids = [2] if row["doc_id"] == 1 else [*encode("a b c").ids, 2]
        assert (row["ids_crc32"], row["offset"]) == (
            zlib.crc32(np.array(ids, "<u4")),
            sequence_lengths[row["sequence_id"]],
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert sequence_lengths == {0: 9}
    assert build_packing_manifest(documents(spark, [])).isEmpty()


def test_packing_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    def make_pieces_df(*lengths):
        return table(
            spark,
            [(1, 0, n) for n in lengths],
            doc_id=pa.int64(),
            piece=pa.int32(),
            length=pa.int64(),
        )

    packed_df = pack_pieces(make_pieces_df(3, 5), 8).select("offset", "rank", "row")
    assert sorted(packed_df.collect()) == [(0, "extra", "extra"), (5, "extra", "extra")]
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_pieces_df(1, 0, None, 9), 8)
