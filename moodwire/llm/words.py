"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from moodwire.llm import arrays
from moodwire.llm.arrays import GOLDEN_RATIO_64, mix64


def build_byte_classes(separators: str, symbols: str = "") -> bytes:
    """Build a byte-class table. A word is a run of ``symbols`` or of other non-separator bytes."""
    return bytes(
        0 if chr(b) in separators else 2 if chr(b) in symbols else 1 for b in range(256)
    )


SPLIT_ON_WHITESPACE = build_byte_classes(string.whitespace)
SPLIT_DROP_PUNCTUATION = build_byte_classes(string.whitespace + string.punctuation)
SPLIT_KEEP_PUNCTUATION = build_byte_classes(string.whitespace, string.punctuation)


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts, stored as byte ranges into the text buffer."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        byte_classes: bytes = SPLIT_ON_WHITESPACE,
    ) -> WordSpans:
        """Tokenize texts using a lookup table from :func:`build_byte_classes`."""
        data, text_offsets = arrays.to_byte_buffers(texts)
        classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[boundaries[:-1]] > 0)
        starts = boundaries[word_runs]
        return cls(
            data,
            text_offsets,
            starts,
            boundaries[word_runs + 1],
            starts.searchsorted(text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        lengths = self.ends - self.starts
        first_chunks = arrays.read_integers(self.data, self.starts, lengths)
        hashes = mix64(first_chunks + lengths.view(np.uint64) * GOLDEN_RATIO_64)

        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        byte_offsets = 8 * arrays.concat_ranges(1, n_extra_chunks)
        chunks = arrays.read_integers(
            self.data,
            self.starts[word_idx] + byte_offsets,
            lengths[word_idx] - byte_offsets,
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(chunks) + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, zero-padding past the end."""
    padded = np.concatenate((word_hashes, np.zeros(width, np.uint64)))
    ngram_hashes = word_hashes.copy()
    for offset in range(1, width):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += padded[offset : offset + len(word_hashes)]
    return mix64(ngram_hashes)
