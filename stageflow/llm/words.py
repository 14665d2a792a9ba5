"""Vectorised tokenization and hashing of words, word n-grams and character n-grams.

Tokens are dictionary-encoded, so each distinct word in a batch is hashed or featurized only once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from stageflow.llm.arrays import (
    from_binary,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    to_binary,
)

# The odd multiplier shared by all polynomial hashes: 2^64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class TokenizedTexts:
    """The ordered tokens of a batch of texts: ``codes`` index the ``vocabulary`` and ``offsets`` delimit the texts.

    ``spans`` holds each token's start and end within its own text, in code points.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    spans: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each token."""
        return hash_words(self.vocabulary)[self.codes]

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.codes)
        )


def hash_whitespace_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split ASCII-lowercased texts on ASCII whitespace and return 64-bit token hashes with per-text offsets.

    Tokens are hashed directly from the byte buffer, eight bytes at a time, without decoding or building a vocabulary.
    """
    data, text_offsets = from_binary(pc.ascii_lower(texts))
    in_token = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_token[1:] != in_token[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(in_token & is_boundary[:-1])
    sizes = np.flatnonzero(in_token & is_boundary[1:]) + 1 - starts

    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = sizes.view(np.uint64) * HASH_BASE
    pending = slice(None)
    for byte_offset in range(0, _LONG_WORD_BYTES, 8):
        chunk = (
            uint64_view[starts[pending] + byte_offset]
            & _BYTE_PREFIX_MASKS[np.minimum(sizes[pending] - byte_offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = np.flatnonzero(sizes > byte_offset + 8)
    for i in pending:
        hashes[i] = xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return hashes, np.searchsorted(starts, text_offsets)


def tokenize_alphabetic(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercased runs of Unicode letters."""
    return _tokenize(
        texts,
        lambda code_points: _char_property_mask(code_points, np.char.isalpha),
        pc.utf8_lower,
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercased runs of Unicode letters and digits."""
    return _tokenize(
        texts,
        lambda code_points: _char_property_mask(code_points, np.char.isalnum),
        pc.utf8_lower,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(words))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash of the ``window_size`` words starting at each position, zero-padding at the end."""
    padded = np.concatenate([hashes, np.zeros(window_size, np.uint64)])
    window_hashes = hashes.copy()
    for offset in range(1, window_size):
        window_hashes *= HASH_BASE
        window_hashes += padded[offset : offset + len(hashes)]
    return mix64(window_hashes)


def character_ngrams(
    words: pa.Array,
    hash_bits: int,
    sizes: Sequence[int],
    affix_sizes: Sequence[int] = (),
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams to ``hash_bits`` bits and return the hashes with per-word offsets.

    Words are padded as ``<word>``. N-grams of ``sizes`` may start anywhere; ``affix_sizes`` adds prefixes and suffixes.
    """
    lengths = pc.utf8_length(words).to_numpy() + 2
    offsets = sizes_to_offsets(lengths)
    all_sizes = sorted({*sizes, *affix_sizes})
    code_points = _code_points(
        f"<{'><'.join(words.to_numpy(zero_copy_only=False))}>{' ' * all_sizes[-1]}"
    )
    positions = concat_ranges(0, lengths)
    remaining = np.repeat(lengths, lengths) - positions

    features = np.empty((len(positions), len(all_sizes)), np.int32)
    is_valid = np.empty(features.shape, bool)
    hashes = np.ones(len(positions), np.uint64)
    for size in range(1, all_sizes[-1] + 1):
        hashes = (
            hashes ^ (hashes >> 29) ^ code_points[size - 1 : size - 1 + len(positions)]
        ) * HASH_BASE
        if size in all_sizes:
            column = all_sizes.index(size)
            features[:, column] = hashes >> (64 - hash_bits)
            is_valid[:, column] = (remaining >= size) & (
                size in sizes or (positions == 0) | (remaining == size)
            )
    valid_indices = np.flatnonzero(is_valid)
    return features.ravel()[valid_indices], np.searchsorted(
        valid_indices, offsets * len(all_sizes)
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _char_property_mask(
    code_points: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    return predicate(np.arange(code_points.max() + 1, dtype=np.uint32).view("U1"))[
        code_points
    ]


def _tokenize(
    texts: pa.Array,
    is_token_char: Callable[[np.ndarray], np.ndarray],
    normalize: Callable[[pa.Array], pa.Array],
) -> TokenizedTexts:
    strings = texts.to_pylist()
    joined = " ".join(["", *strings, ""])
    text_starts = sizes_to_offsets([len(string) + 1 for string in strings]) + 1
    in_token = is_token_char(_code_points(joined))
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1

    data = np.frombuffer(joined.encode(), np.uint8)
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    byte_boundaries = boundaries + np.searchsorted(
        continuations - np.arange(len(continuations)), boundaries, "right"
    )
    separators_and_tokens = to_binary(data, np.concatenate([[0], byte_boundaries]))
    encoded = separators_and_tokens.take(
        np.arange(1, len(boundaries), 2)
    ).dictionary_encode()

    offsets = np.searchsorted(boundaries[::2], text_starts)
    spans = (
        boundaries.reshape(-1, 2)
        - np.repeat(text_starts[:-1], np.diff(offsets))[:, None]
    )
    return TokenizedTexts(
        normalize(encoded.dictionary.cast(pa.string())),
        encoded.indices.to_numpy(),
        offsets,
        spans,
    )
