"""Tests for byte-level token hashing, using regex tokenization as the reference."""

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stageflow.llm.arrays import sizes_to_offsets
from stageflow.llm.words import hash_whitespace_tokens
from tests.llm.support import EDGE_CASE_TEXTS, spaced

FRAGMENTS = st.sampled_from([*"aAbÉé \t\r\x00\x08\x0e\u00a0", "x" * 7, "x" * 63])


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(FRAGMENTS).map("".join)))
@example([text or "" for text in EDGE_CASE_TEXTS])
@example([f"{'x' * size}{suffix}" for size in range(80) for suffix in "abA"])
def test_hashes_match_iff_tokens_are_equal(texts):
    hashes, offsets = hash_whitespace_tokens(
        pa.array(["outside the slice", *texts]).slice(1)
    )
    tokens = [token for text in texts for token in spaced(text)]
    assert (
        offsets.tolist()
        == sizes_to_offsets([len(spaced(text)) for text in texts]).tolist()
    )
    assert (
        len(set(tokens))
        == len(set(hashes.tolist()))
        == len(set(zip(tokens, hashes.tolist())))
    )
