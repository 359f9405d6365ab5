"""Latent semantic indexing of short overlapping passages using distributed randomised SVD."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from moodwire.llm import arrays
from moodwire.llm.sums import sum_over_texts
from moodwire.llm.words import SPLIT_DROP_PUNCTUATION, WordSpans
from moodwire.settings import MIB
from moodwire.storage.scratch import release_shuffles

BLOCK_BYTES = MIB // 2
# A passage is a sliding window of two strides, so consecutive passages overlap by half.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
# Number of hash buckets for words (a power of two). An extra zero-weight term pads short passages.
N_TERMS = 2**15
PADDING_TERM = N_TERMS
PACKED_TERM_DTYPE = np.dtype("<u2")
OVERSAMPLING = 8
# Small enough for the vectors to stay in the CPU cache while they are summed.
STRIDES_PER_BATCH = 32
# Components with an eigenvalue above this (in units of passages) are scaled down to it, so content
# common to all passages does not dominate. Scaling weaker ones up would push near-duplicates apart.
SHARED_TERM_THRESHOLD = 2.0
# Whitespace and punctuation from Latin-1, General Punctuation and scripts written without spaces.
NON_ASCII_PUNCTUATION = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{30FB}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}"
    r"\x{E5A}\x{E5B}\x{F04}-\x{F14}\x{104A}\x{104B}\x{17D4}-\x{17D6}]"
)
# One character, plus its combining marks, from a script written without spaces between words.
UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Bopomofo}\p{Yi}"
    r"\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
    r"\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}]\p{M}*"
)
# The lowest non-ASCII UTF-8 byte, and the lowest lead byte of such a character (U+02EA, Bopomofo).
BEYOND_ASCII, UNSPACED_LEAD = 0x80, 0xCB


def hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, ignoring case and punctuation.

    In scripts without spaces, such as Chinese, Japanese and Thai, each character is a word.
    """
    normalised = _transform_non_ascii(
        pc.ascii_lower(texts), BEYOND_ASCII, _normalise_text
    )
    words = WordSpans.of(
        _transform_non_ascii(normalised, UNSPACED_LEAD, _split_unspaced_scripts),
        SPLIT_DROP_PUNCTUATION,
    )
    return words.hashes(), words.offsets


def _normalise_text(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.replace_substring_regex(texts, NON_ASCII_PUNCTUATION, " "))


def _split_unspaced_scripts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, UNSPACED_CHARACTER, r" \0 ")


def _transform_non_ascii(
    texts: pa.Array | pa.ChunkedArray,
    min_byte: int,
    transform: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Transform only the texts containing a byte >= ``min_byte``, since regexes are expensive."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    data, offsets = arrays.to_byte_buffers(texts)
    mask = np.diff(offsets) > 0
    mask[mask] = np.maximum.reduceat(data, offsets[:-1][mask]) >= min_byte
    return pc.replace_with_mask(texts, mask, transform(texts.filter(mask)))


@dataclass(frozen=True)
class PassageTerms:
    """Term ids for a batch of texts, split into strides. A passage is two consecutive strides."""

    strides: np.ndarray
    stride_offsets: np.ndarray
    first_stride: np.ndarray
    row: np.ndarray
    start: np.ndarray

    @staticmethod
    def unpack(column: pa.Array) -> PassageTerms:
        """Deserialise a binary column produced by :meth:`pack`."""
        data, offsets = arrays.to_byte_buffers(column)
        terms = data.view(PACKED_TERM_DTYPE).astype(np.int32)
        return PassageTerms(
            *_build_passage_layout(
                terms, offsets // (STRIDE * PACKED_TERM_DTYPE.itemsize)
            )
        )

    def pack(self) -> pa.Array:
        """Serialise the strides of each text into one binary value."""
        data = self.strides.astype(PACKED_TERM_DTYPE)
        return arrays.to_binary_column(
            data, self.stride_offsets * STRIDE * PACKED_TERM_DTYPE.itemsize
        )

    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse passage-term matrix in COO format: (passage, term, count)."""
        terms, is_boundary = self._sorted_terms()
        boundaries = np.flatnonzero(is_boundary)
        return (
            boundaries[:-1] // PASSAGE_WORDS,
            terms[boundaries[:-1]],
            np.diff(boundaries),
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        terms, is_boundary = self._sorted_terms()
        squared_idf = (idf**2).take(terms)
        base_sums = squared_idf.reshape(-1, PASSAGE_WORDS) @ np.ones(
            PASSAGE_WORDS, np.float32
        )
        # The n-th repeat of a term adds 2n to its squared count, on top of the 1 counted above.
        repeats = np.flatnonzero(~is_boundary)
        repeat_ranks = arrays.concat_ranges(
            1, np.diff(arrays.run_offsets(repeats - np.arange(len(repeats))))
        )
        repeat_sums = np.bincount(
            repeats // PASSAGE_WORDS,
            squared_idf[repeats] * 2 * repeat_ranks,
            len(base_sums),
        )
        return np.sqrt(base_sums + repeat_sums).astype(np.float32)

    def _sorted_terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's sorted terms and a boundary mask for runs of equal terms."""
        stride_pairs = self.strides.take(self.first_stride[:, None] + [0, 1], axis=0)
        stride_pairs.reshape(-1, PASSAGE_WORDS).sort(axis=1)
        terms = stride_pairs.ravel()
        is_boundary = np.ones(len(terms) + 1, bool)
        is_boundary[1:-1] = terms[1:] != terms[:-1]
        is_boundary[::PASSAGE_WORDS] = True
        return terms, is_boundary


def _build_passage_layout(
    terms: np.ndarray, stride_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build the :class:`PassageTerms` fields from terms already padded to whole strides."""
    n_passages = np.maximum(np.diff(stride_offsets) - 1, 0)
    return (
        terms.reshape(-1, STRIDE),
        stride_offsets,
        arrays.concat_ranges(stride_offsets[:-1], n_passages),
        arrays.parent_indices(n_passages),
        arrays.concat_ranges(0, n_passages) * STRIDE,
    )


@dataclass(frozen=True)
class HashedPassages(PassageTerms):
    """Passages that also store full word hashes, since different words can collide on a term id."""

    words: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedPassages:
        """Split texts into passages. Any text containing a word yields at least one passage."""
        words, offsets = hash_normalised_words(texts)
        word_counts = np.diff(offsets)
        n_passages = np.maximum((word_counts - 1) // STRIDE, word_counts > 0)
        stride_offsets = arrays.lengths_to_offsets(n_passages + (word_counts > 0))
        terms = np.full(stride_offsets[-1] * STRIDE, PADDING_TERM, np.int32)
        terms[arrays.concat_ranges(stride_offsets[:-1] * STRIDE, word_counts)] = (
            words.astype(np.int32) & (N_TERMS - 1)
        )
        return cls(*_build_passage_layout(terms, stride_offsets), words, offsets)

    def words_of(self, row: int) -> np.ndarray:
        """Return the word hashes of the text at index ``row``."""
        return self.words[self.word_offsets[row] : self.word_offsets[row + 1]]


class LatentSpace:
    """Projects passages onto a basis of term space, stored as one IDF-weighted row per term."""

    def __init__(self, idf: np.ndarray, term_vectors: np.ndarray):
        self.idf = idf
        self.term_vectors = term_vectors.astype(np.float32, copy=False)

    def __reduce__(self) -> tuple:
        # Serialise as float16: every executor stores a copy per pass, and half precision is enough.
        return LatentSpace, (self.idf, self.term_vectors.astype(np.float16))

    def embed(self, passages: PassageTerms) -> np.ndarray:
        """Embed each passage. The norm is small if the space captures little of the passage."""
        vectors = self.term_sums(passages)
        vectors /= passages.norms(self.idf)[:, None]
        return vectors

    def term_sums(self, passages: PassageTerms) -> np.ndarray:
        """Sum the term vectors of each passage."""
        return self.pair_sums(passages.strides).take(passages.first_stride, axis=0)

    def pair_sums(self, strides: np.ndarray) -> np.ndarray:
        """Sum the term vectors of each stride and the next one, ignoring text boundaries."""
        sums = np.empty((len(strides), self.term_vectors.shape[1]), np.float32)
        for start in range(0, len(sums), STRIDES_PER_BATCH):
            batch_slice = slice(start, start + STRIDES_PER_BATCH)
            np.add.reduce(
                self.term_vectors.take(strides[batch_slice].T, axis=0),
                out=sums[batch_slice],
            )
        _add_next_row_inplace(sums)
        return sums


def _add_next_row_inplace(rows: np.ndarray) -> None:
    """Add the next row to each row in place, in blocks to avoid copying the whole array."""
    for start in range(0, len(rows), arrays.CACHE_BLOCK_ROWS):
        block = rows[start : start + arrays.CACHE_BLOCK_ROWS + 1]
        block[:-1] += block[1:]


def encode_terms(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with packed ``terms`` (two bytes per word). No-op if already encoded.

    The functions below accept either form. Materialised terms avoid re-tokenising on every pass.
    """
    if "text" not in texts.columns:
        return texts

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches, BLOCK_BYTES):
            other_columns = {
                name: block[name] for name in block.schema.names if name != "text"
            }
            yield pa.record_batch(
                other_columns | {"terms": HashedPassages.of(block["text"]).pack()}
            )

    fields = [*texts.drop("text").schema, StructField("terms", BinaryType())]
    return texts.mapInArrow(encode_batches, StructType(fields))


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF across all passages, and the total passage count."""

    def accumulate_counts(totals: np.ndarray, block: pa.RecordBatch) -> None:
        passages = PassageTerms.unpack(block["terms"])
        totals[:PADDING_TERM] += np.bincount(
            passages.term_counts()[1], minlength=N_TERMS
        )[:PADDING_TERM]
        totals[PADDING_TERM] += len(passages.row)

    totals = sum_over_texts(
        encode_terms(texts),
        accumulate_counts,
        (N_TERMS + 1,),
        np.int64,
        BLOCK_BYTES,
        "terms",
    )
    idf = np.log1p(totals[PADDING_TERM] / (1 + totals[:PADDING_TERM]))
    return np.append(idf, 0).astype(np.float32), int(totals[PADDING_TERM])


def fit_latent_space(
    texts: DataFrame, idf: np.ndarray, rank: int, power_steps: int = 1
) -> LatentSpace:
    """Fit a truncated SVD of the passage-term matrix, weighting each text by its ``weight``.

    Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011): the matrix A stays
    distributed across tasks, which multiply a thin basis by A^T A once per power iteration. The
    final pass only needs the small Gram matrix of the passages projected onto that basis.
    """
    shape = (N_TERMS + 1, rank + OVERSAMPLING)
    basis = np.random.default_rng(0).standard_normal(shape, np.float32)
    for _ in range(power_steps):
        sketch = _gram_product(texts, idf, basis)
        basis = sketch @ _whitening_matrix(sketch.T @ sketch, shape[1])
    projection = basis @ _whitening_matrix(
        _projected_gram(texts, idf, basis), rank, SHARED_TERM_THRESHOLD
    )
    return LatentSpace(idf, projection * idf[:, None])


def _gram_product(texts: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute A^T A B for the weighted passage-term matrix A and the basis B."""
    space = LatentSpace(idf, basis * idf[:, None])

    def accumulate_product(product: np.ndarray, block: pa.RecordBatch) -> None:
        passages = PassageTerms.unpack(block["terms"])
        weights = block["weight"].to_numpy()[passages.row]
        # Stride pairs that cross a text boundary are not passages, so their scale stays zero.
        scale = np.zeros(len(passages.strides), np.float32)
        scale[passages.first_stride] = weights / passages.norms(idf) ** 2
        latent = space.pair_sums(passages.strides)
        latent *= scale[:, None]
        # Each word accumulates the vectors of both passages that contain its stride.
        _add_next_row_inplace(latent[::-1])
        terms = passages.strides.ravel()
        arrays.scatter_add_rows(product, terms, latent, np.arange(len(terms)) // STRIDE)

    encoded = encode_terms(texts)
    product = sum_over_texts(
        encoded, accumulate_product, basis.shape, np.float32, BLOCK_BYTES, "terms"
    )
    release_shuffles(texts.sparkSession)
    return product * idf[:, None]


def _projected_gram(texts: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute B^T A^T A B as (AB)^T (AB), which avoids scattering back into term space."""
    space = LatentSpace(idf, basis * idf[:, None])

    def accumulate_gram(gram: np.ndarray, block: pa.RecordBatch) -> None:
        passages = PassageTerms.unpack(block["terms"])
        scale = np.sqrt(block["weight"].to_numpy())[passages.row] / passages.norms(idf)
        latent = space.term_sums(passages)
        latent *= scale.astype(np.float32)[:, None]
        gram += latent.T @ latent

    shape = (basis.shape[1], basis.shape[1])
    return sum_over_texts(
        encode_terms(texts), accumulate_gram, shape, np.float64, BLOCK_BYTES, "terms"
    )


def _whitening_matrix(
    gram: np.ndarray, rank: int, eigenvalue_floor: float = 0.0
) -> np.ndarray:
    """Return the top eigenvectors divided by sqrt(eigenvalue), dropping negligible components."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    top = np.flatnonzero(eigenvalues > 1e-7 * eigenvalues.max(initial=0))[-rank:]
    return (
        eigenvectors[:, top] / np.sqrt(np.maximum(eigenvalues[top], eigenvalue_floor))
    ).astype(np.float32)
