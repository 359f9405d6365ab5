"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Compute a MinHash sketch of every text in one pass, and deduplicate identical shingle sets.
2. Run a chosen-path similarity join over the sketches to cluster documents into candidate groups.
3. Verify links within each group on the full shingle sets. Texts are therefore fetched per group,
   rather than for every tree or pair they appear in. A large group that is connected only by a
   shared template is split using its rare shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm import arrays
from moodwire.llm.arrays import GOLDEN_RATIO_64, mix64
from moodwire.llm.chosen_path import (
    ForestConfig,
    find_candidate_links,
    compute_minhash_sketches,
)
from moodwire.llm.corpus import select_id_and_text, exclude_ids
from moodwire.llm.linking import (
    LinkTest,
    LinkCandidates,
    connected_components_in_groups,
    smallest_roots,
)
from moodwire.llm.rare_shingles import find_link_candidates
from moodwire.llm.words import WordSpans, window_hashes
from moodwire.operators.joins import salted_join
from moodwire.operators.ranking import earliest
from moodwire.settings import MIB
from moodwire.storage.scratch import materialize, release_shuffles

BLOCK_BYTES = MIB
SKETCH_SCHEMA = (
    "doc_id long, n_bytes long, n_shingles long, set_key binary, sketch binary"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns, per input row, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``kept`` (true for that id). There are no false positives. A link at
    the threshold is found with probability ``recall``, and more similar pairs with higher probability.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text has no shingles and is
    never linked. Duplicate rows each get the same result, and rows with a null id are dropped.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    forest_config = ForestConfig(threshold, recall)
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = select_id_and_text(docs, id_col, text_col)
    sketches = texts.mapInArrow(
        partial(_compute_sketches, width=shingle_words), SKETCH_SCHEMA
    )
    sketches = materialize(sketches, "sketches")
    distinct_sets = materialize(
        earliest(sketches.filter("n_shingles > 0"), ["set_key"], "doc_id"), "sets"
    )

    candidate_groups = smallest_roots(
        find_candidate_links(distinct_sets, forest_config)
    ).withColumnRenamed("root", "group")
    release_shuffles(docs.sparkSession)
    roots = connected_components_in_groups(
        candidate_groups.join(distinct_sets.select("doc_id", "n_bytes"), "doc_id"),
        texts.withColumnRenamed("text", "payload"),
        partial(_make_jaccard_link_test, width=shingle_words, share=min_jaccard),
        partial(_find_link_candidates, width=shingle_words, share=min_jaccard),
    )

    set_roots = distinct_sets.join(roots, "doc_id", "left").select(
        "set_key", F.coalesce("root", "doc_id").alias("root")
    )
    doc_keys = sketches.select("doc_id", "n_shingles", "set_key")
    with_roots = salted_join(
        doc_keys, materialize(set_roots, "set-roots"), ["set_key"], "left"
    )
    component_id = F.coalesce("root", "doc_id")
    is_canonical = (component_id == F.col("doc_id")).alias("kept")
    return with_roots.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the duplicates found by :func:`find_near_duplicates`, leaving other rows unchanged."""
    components = find_near_duplicates(
        docs, shingle_words, threshold, id_col=id_col, text_col=text_col
    )
    return exclude_ids(
        docs, materialize(components.filter("not kept"), "near-duplicates"), id_col
    )


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and per-text offsets."""
    words = WordSpans.of(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
    padded_offsets = arrays.lengths_to_offsets(words.counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(padded_offsets[:-1], words.counts)] = (
        words.hashes()
    )
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes(padded_hashes, width)[
        arrays.concat_ranges(padded_offsets[:-1], shingle_counts)
    ]
    row_indices = arrays.parent_indices(shingle_counts)
    is_first = arrays.first_occurrence_mask(
        shingles + row_indices.view(np.uint64) * GOLDEN_RATIO_64
    )
    return shingles[is_first], row_indices[is_first].searchsorted(
        np.arange(len(padded_offsets))
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches, BLOCK_BYTES):
        shingles, offsets = compute_shingle_sets(block["text"], width)
        # Two 64-bit sums form a 128-bit key that is independent of shingle order.
        set_keys = np.stack(
            [arrays.segment_sum(x, offsets) for x in (shingles, mix64(shingles))],
            axis=1,
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                "n_shingles": np.diff(offsets),
                "set_key": arrays.to_binary_column(
                    set_keys, np.arange(len(offsets)) * 16
                ),
                "sketch": compute_minhash_sketches(shingles, offsets),
            }
        )


def _find_link_candidates(
    payloads: DataFrame, width: int, share: Fraction
) -> LinkCandidates:
    def to_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches, BLOCK_BYTES):
            shingles, offsets = compute_shingle_sets(block["text"], width)
            shingle_sets = arrays.to_list_column(shingles.view(np.int64), offsets)
            yield pa.record_batch({"doc_id": block["doc_id"], "shingles": shingle_sets})

    texts = payloads.withColumnRenamed("payload", "text")
    return find_link_candidates(
        texts.mapInArrow(to_shingle_sets, "doc_id long, shingles array<long>"), share
    )


def _make_jaccard_link_test(
    texts: pa.ChunkedArray, width: int, share: Fraction
) -> LinkTest:
    shingles, offsets = compute_shingle_sets(texts, width)
    set_sizes = np.diff(offsets)
    # Encode each set as a bitmap over the shingles that occur in more than one text.
    is_shared = arrays.occurrence_counts(shingles) > 1
    vocabulary, bit_indices = np.unique(shingles[is_shared], return_inverse=True)
    bitmaps = np.zeros((len(set_sizes), len(vocabulary) // 64 + 1), np.uint64)
    flat_indices = (
        arrays.parent_indices(set_sizes)[is_shared] * bitmaps.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bitmaps.ravel(),
        flat_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )

    def is_linked(index: int, other_indices: np.ndarray) -> np.ndarray:
        intersection = np.bitwise_count(bitmaps[other_indices] & bitmaps[index]).sum(
            axis=1, dtype=np.int64
        )
        union = set_sizes[other_indices] + set_sizes[index] - intersection
        return intersection * share.denominator >= union * share.numerator

    return is_linked
