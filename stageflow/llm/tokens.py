"""Encode texts as token ids and character spans using a ``tokenizers`` vocabulary file.

Byte-level BPE never merges across word boundaries, so each task encodes a distinct word once and caches the
result. The ids are identical to encoding each text directly, which is the fallback for other tokenizers.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stageflow.llm.arrays import (
    from_binary,
    from_list_array,
    sizes_to_offsets,
    take_rows,
    to_binary,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 1000
_SPACES, _PUNCTUATION = b" \n", b".,"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
    ).read_text(encoding="utf-8")


class Encoder:
    """Per-task tokenizer that does not add special tokens, pad or truncate."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._forget()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids as a flat uint32 array with per-text offsets."""
        if self._token_bytes is None:
            return self._encode_directly(texts)[:2]
        data, text_offsets = from_binary(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = to_binary(data, word_offsets).dictionary_encode()
        cache_idx = self._remember(words.dictionary)
        ids, offsets = take_rows(
            self._ids, self._offsets, cache_idx[words.indices.to_numpy()]
        )
        return ids, offsets[np.searchsorted(word_offsets, text_offsets)]

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end within its text, in code points, with per-text offsets.

        A token that contains only part of a character spans the whole character.
        """
        if self._token_bytes is None:
            _, offsets, spans = self._encode_directly(texts)
            return spans, offsets
        ids, offsets = self.ids(texts)
        data, text_offsets = from_binary(texts)
        char_offsets = sizes_to_offsets((data & 0xC0) != 0x80)
        byte_offsets = sizes_to_offsets(self._token_bytes[ids])
        spans = np.column_stack(
            [char_offsets[byte_offsets[:-1] + 1] - 1, char_offsets[byte_offsets[1:]]]
        )
        return (
            spans
            - np.repeat(char_offsets[text_offsets[:-1]], np.diff(offsets))[:, None],
            offsets,
        )

    def _encode_directly(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch(
            texts.to_pylist(), add_special_tokens=False
        )
        ids, offsets = from_list_array(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )
        spans = np.array(
            [span for encoding in encodings for span in encoding.offsets], np.int64
        )
        return ids, offsets, spans.reshape(-1, 2)

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            sizes_to_offsets([]),
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_idx = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))

        strings = new_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = [strings[start : start + _WORDS_PER_CALL]]
            ids += self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        word_ends = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), from_binary(new_words)[1][1:]
        )

        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + word_ends])
        self._ids = np.concatenate([self._ids, ids])
        return cache_idx


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_bpe = (
        config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in config["model"]["vocab"]) == 256
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            set(token["content"].encode()) & set(_SPACES + _PUNCTUATION)
            for token in added_tokens
        )
    )
    if not is_plain_byte_bpe:
        return None
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets no token crosses: where whitespace starts, or a period or comma follows an ASCII letter."""
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    prev_byte, prev2_byte = padded[1:-1], padded[:-2]
    after_visible = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~np.isin(prev2_byte, _WIDE_SPACE_BYTES, kind="sort")
    )
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_space, is_punctuation = (
        np.isin(data, list(delimiters), kind="sort")
        for delimiters in (_SPACES, _PUNCTUATION)
    )
    is_boundary = np.append(
        is_space & after_visible | is_punctuation & after_letter, True
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
