"""Vectorised word splitting and hashing for batches of texts."""

import unicodedata

import numpy as np
import pyarrow as pa

from gesso.llm.arrays import lengths_to_offsets, mix64

_HASH_BASE = 0x9E3779B97F4A7C15
# Lowercase mapping for the Unicode planes that contain letters; zero for anything but a letter, mark or digit.
_CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in map(chr, range(0x33800))
    ],
    np.uint32,
)


class Words:
    """The alphanumeric words in a batch of non-null texts, in order. Case and punctuation are ignored.

    hashes: each word's 64-bit hash.
    offsets: the index of each text's first word, followed by the total word count.
    text: the index of each word's text.
    starts, ends: each word's span in its text, as zero-based code point offsets.
    """

    def __init__(self, texts: pa.Array):
        strings = [
            encoded.decode(errors="replace")
            for encoded in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        folded = _CASE_FOLD_TABLE.take(code_points, mode="clip")
        boundaries = np.flatnonzero(np.diff(folded != 0))
        # Offsets exclude the leading space, so a word's start is also the buffer index of the preceding character.
        self._before = boundaries[0::2]
        self.lengths = boundaries[1::2] - boundaries[0::2]
        text_starts = lengths_to_offsets([len(string) + 1 for string in strings])
        self.offsets = np.searchsorted(self._before, text_starts)
        self.text = np.repeat(np.arange(len(strings)), np.diff(self.offsets))
        self.starts = self._before - text_starts[self.text]
        self.ends = self.starts + self.lengths

        powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(folded)))
        self._to_origin = powers[::-1][self._before] * np.uint64(
            pow(_HASH_BASE, -len(folded), 1 << 64)
        )
        self._sums = np.cumsum(np.multiply(powers, folded, out=powers), out=powers)
        self.hashes = mix64(self.prefix_hashes(self.lengths))

    def __len__(self) -> int:
        return len(self.lengths)

    def prefix_hashes(self, prefix_length: int | np.ndarray) -> np.ndarray:
        """Return a polynomial hash of each word's first `prefix_length` characters, or zero for shorter words."""
        sums = (
            self._sums.take(self._before + prefix_length, mode="clip")
            - self._sums[self._before]
        )
        return sums * self._to_origin * (self.lengths >= prefix_length)

    def shingle_hashes(self, size: int) -> np.ndarray:
        """Hash each shingle of `size` consecutive words. Shingles near a text's end extend into the next text."""
        count = max(len(self) - size + 1, 0)
        combined = np.zeros(count, np.uint64)
        for offset in range(size):
            combined = (
                combined * np.uint64(_HASH_BASE) + self.hashes[offset : offset + count]
            )
        return mix64(combined)

    def is_first(self) -> np.ndarray:
        """Return a mask marking the first word of each text."""
        return np.diff(self.text, prepend=-1) != 0
