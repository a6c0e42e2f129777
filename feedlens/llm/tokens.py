"""Batch tokenization that encodes each distinct word only once per batch."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedlens.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    slice_by_budget,
    spans,
    segment_sums,
)

_WORDS_PER_CALL = 128
_WORDS_PER_BATCH = 2**16

# The last UTF-8 byte of every character that a tokenizer may treat as whitespace.
_WHITESPACE_LAST_BYTES = sorted(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)


class WordwiseTokenizer:
    """Wrapper for a byte-level BPE tokenizer, loaded from its `tokenizers` JSON definition.

    Tokens never span a non-whitespace character and a following space. Texts can therefore be
    split at those boundaries into *words* whose token ids do not depend on context.
    """

    def __init__(self, tokenizer_json: str, token_bytes: np.ndarray):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = token_bytes
        self._is_visible = ~np.isin(np.arange(256), _WHITESPACE_LAST_BYTES)

    def encode(self, texts: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        utf8, text_offsets = from_binary_array(texts, np.uint8)
        bounds = np.zeros(len(utf8) + 1, bool)
        bounds[1:-1] = (utf8[1:] == ord(" ")) & self._is_visible[utf8[:-1]]
        bounds[text_offsets] = True
        bounds = np.flatnonzero(bounds)
        words = to_binary_array(utf8, bounds).dictionary_encode()
        dict_tokens, dict_offsets = self._encode_words(words.dictionary, dtype)
        starts = dict_offsets[:-1]
        lengths = np.diff(dict_offsets).astype(np.int32)
        indices = words.indices.to_numpy()
        chunks = np.split(
            indices, np.arange(_WORDS_PER_BATCH, len(indices), _WORDS_PER_BATCH)
        )
        ids = np.concatenate(
            [dict_tokens[spans(starts[chunk], lengths[chunk])] for chunk in chunks]
        )
        return ids, lengths_to_offsets(
            segment_sums(lengths[indices], np.searchsorted(bounds, text_offsets))
        )

    def _encode_words(
        self, words: pa.Array, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode runs of words joined at safe boundaries, then split the ids by byte offset."""
        utf8, offsets = from_binary_array(words, np.uint8)
        starts = offsets[:-1]
        is_run_start = (utf8[starts] != ord(" ")) | ~self._is_visible[utf8[starts - 1]]
        is_run_start[::_WORDS_PER_CALL] = True
        run_offsets = np.append(starts[is_run_start], len(utf8))
        runs = to_binary_array(utf8, run_offsets).cast(pa.string())
        chunks = [np.empty(0, dtype)]
        for run_slice in slice_by_budget(np.diff(run_offsets), _WORDS_PER_BATCH):
            strings = runs[run_slice].to_pylist()
            encoded = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                np.fromiter(chain.from_iterable(run.ids for run in encoded), dtype)
            )
        ids = np.concatenate(chunks)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def token_byte_counts(tokenizer_json: str) -> np.ndarray:
    """Return the length in bytes of each token's text, indexed by token id.

    Raises `ValueError` if the tokenizer does not support word-by-word encoding.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_standard = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    spans_words = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in added_tokens
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not is_standard
        or spans_words
        or config.get("normalizer")
    ):
        raise ValueError(
            "Packing needs a byte-level BPE tokenizer that leaves the text as it is."
        )
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    counts = np.zeros(max(sizes) + 1, np.int32)
    counts[list(sizes)] = list(sizes.values())
    return counts
