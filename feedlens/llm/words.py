"""Vectorised word splitting and hashing on numpy arrays, avoiding a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlens.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    spans,
    segment_sums,
)

_NUM_CODE_POINTS = 0x110000


def word_alphabet(digits: bool = True) -> np.ndarray:
    """Build a lookup table from code point to lowercase letter or digit, or 0 for delimiters."""
    characters = np.arange(_NUM_CODE_POINTS, dtype=np.uint32).view("U1")
    is_word_char = (
        np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
    )
    table = np.where(is_word_char, characters.view(np.uint32), 0)
    uppercase_codes = np.flatnonzero(is_word_char & np.strings.istitle(characters))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table


def verbatim_alphabet() -> np.ndarray:
    """Build a lookup table that splits on ASCII whitespace and keeps other characters distinct."""
    table = np.arange(_NUM_CODE_POINTS, dtype=np.uint32)
    table[0] = _NUM_CODE_POINTS
    table[list(b" \t\n\v\f\r")] = 0
    return table


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets. Nulls are treated as empty."""
    utf8, _ = from_binary_array(texts, np.uint8)
    utf32 = str(utf8, "utf-8").encode("utf-32-le")
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(lengths)


def hash_lists(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit multilinear hash of each list of non-zero integers."""
    factors = mix64(np.arange(lengths.max(initial=0))) | 1
    return mix64(
        segment_sums(factors[spans(0, lengths)] * values, lengths_to_offsets(lengths))
    )


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of `window_size` hashes, indexed by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. Text i covers word indices `offsets[i]:offsets[i + 1]`."""

    letters: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_lists(self.letters, self.lengths)

    def take(self, indices: np.ndarray) -> "Words":
        """Return the words at `indices` as a single text."""
        lengths = self.lengths[indices]
        letters = self.letters[
            spans(lengths_to_offsets(self.lengths)[indices], lengths)
        ]
        return Words(letters, lengths, np.array([0, len(indices)]))


def split_words(texts: pa.Array, alphabet: np.ndarray) -> Words:
    """Split texts into words, treating characters that `alphabet` maps to 0 as delimiters."""
    codes, text_offsets = code_points(texts)
    letters = alphabet.take(codes)
    is_word_char = letters != 0
    # Entry i is true if characters i - 1 and i belong to the same word.
    same_word = np.zeros(len(codes) + 1, bool)
    same_word[1:-1] = is_word_char[1:] & is_word_char[:-1]
    same_word[text_offsets] = False
    starts = np.flatnonzero(is_word_char & ~same_word[:-1])
    ends = np.flatnonzero(is_word_char & ~same_word[1:])
    return Words(
        letters[is_word_char], ends - starts + 1, np.searchsorted(starts, text_offsets)
    )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on line feeds and return the lines and per-text counts. Nulls are treated as empty."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    return lines.flatten(), pc.list_value_length(lines).to_numpy()
