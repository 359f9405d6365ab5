"""Substring deduplication across documents using De Bruijn graph compaction.

Each window of k words is an *edge* from the *node* of its first k - 1 words to the node of its last
k - 1 words. A document is a walk through this graph, and a repeated passage is a path shared by
several walks.

1. Each *visit* to a node is shuffled to that node's bucket with its incoming and outgoing edges.
   A node is a *junction* if shared walks merge or diverge there. All other nodes are interior to
   non-branching paths and are discarded (as in Minkin, Pham and Medvedev, 2017).
2. The junctions that open and close a shared path are joined, which compacts the path into one
   span of word positions per walk.
3. The words in each span are read back and compared by SHA-256. Short fingerprints are therefore
   sufficient in step 1: an edge collision within a bucket only produces an extra candidate span.

Each block of documents first resolves its internal duplicate edges in a local graph, then emits
each edge only once. This avoids bucket skew even if a passage occurs in a third of all documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.llm import arrays
from moodwire.llm.arrays import GOLDEN_RATIO_64, mix64
from moodwire.llm.corpus import select_id_and_text, estimate_text_bytes
from moodwire.llm.words import WordSpans, window_hashes
from moodwire.settings import MIB, get_shuffle_partitions
from moodwire.storage.scratch import materialize, release_shuffles

BLOCK_BYTES = 2 * MIB
TEXT_BYTES_PER_BUCKET = 2 * MIB
FINGERPRINT_BITS = 40
NO_EDGE = np.uint64(0)

# All visits from one block to one bucket are shuffled as a single row of packed integers.
VISIT_FIELDS = ("entering", "leaving", "id_offset", "position")
VISIT_BATCH_SCHEMA = "bucket long, first_id long, n long, " + ", ".join(
    f"{f} binary" for f in VISIT_FIELDS
)
JUNCTIONS_SCHEMA = (
    "graph long, doc_id long, position int, opens boolean, closes boolean"
)
DIGESTS_SCHEMA = "doc_id long, start int, end int, digest binary"
RESULT_SCHEMA = """doc_id long, text binary, n_words long, n_removed long,
    removed array<struct<start: int, end: int>>"""


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, the remaining ``text``, the original ``n_words``,
    ``n_removed`` and the ``removed`` ranges of word positions. Words are split on ASCII whitespace
    and compared without normalisation. Each word is removed along with its trailing whitespace.
    Windows are matched against the original input.

    Null texts are returned as empty, and texts shorter than the window are unchanged. Passages
    repeated only within one document are kept. Duplicate rows get the same result and are not
    deduplicated against each other. Rows with a null id are dropped.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    texts = select_id_and_text(docs, id_col, text_col)
    spans = materialize(shared_paths(texts, window), "shared-paths")
    release_shuffles(docs.sparkSession)
    digests = texts.join(_collect_spans_per_document(spans), "doc_id").mapInArrow(
        _digest_spans, DIGESTS_SCHEMA
    )
    with_spans = texts.join(
        _collect_spans_per_document(_find_repeated_spans(digests)), "doc_id", "left"
    )
    stripped = with_spans.mapInArrow(
        partial(_strip_spans, window=window), RESULT_SCHEMA
    )
    return stripped.withColumn("text", F.col("text").cast("string"))


def shared_paths(texts: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for each traversal of a compacted shared path."""
    n_buckets = max(
        4 * get_shuffle_partitions(texts),
        estimate_text_bytes(texts) // TEXT_BYTES_PER_BUCKET,
    )
    junctions = (
        # Sort so that an edge's first visit in a block has the smallest id, even on task retry.
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_emit_visits, window=window, n_buckets=n_buckets),
            VISIT_BATCH_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_find_junctions, JUNCTIONS_SCHEMA)
    )
    walk_window = Window.partitionBy("doc_id", "graph").orderBy("position")
    numbered = (
        materialize(junctions, "junctions").repartition("doc_id", "graph").distinct()
    )
    numbered = numbered.withColumn("path_no", F.count_if("opens").over(walk_window))
    path_starts = numbered.filter("opens").select(
        "doc_id", "graph", "path_no", F.col("position").alias("start")
    )
    path_ends = numbered.filter("closes").select(
        "doc_id",
        "graph",
        (F.col("path_no") - F.col("opens").cast("int")).alias("path_no"),
        (F.col("position") + window - 1).alias("end"),
    )
    return path_starts.join(path_ends, ["doc_id", "graph", "path_no"]).select(
        "doc_id", "start", "end"
    )


def _collect_spans_per_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _find_repeated_spans(digests: DataFrame) -> DataFrame:
    # Salt each digest (``lane``) to avoid skew. Only each salt's earliest span is compared globally.
    earliest = F.min("earliest").over(Window.partitionBy("digest", "lane"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(get_shuffle_partitions(digests)))
    is_later = F.col("doc_id") > F.col("earliest")
    return (
        digests.withColumns({"lane": salt, "earliest": F.col("doc_id")})
        .withColumn("earliest", earliest)
        .withColumn("lane", F.when(is_later, F.col("lane")).otherwise(-1))
        .withColumn("earliest", earliest)
        .filter(is_later)
    )


def _emit_visits(
    batches: Iterator[pa.RecordBatch], window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches, BLOCK_BYTES):
        ids = block["doc_id"].to_numpy()
        words = WordSpans.of(block["text"])
        n_nodes = np.where(words.counts >= window, words.counts - window + 2, 0)
        row = arrays.parent_indices(n_nodes)
        position = arrays.concat_ranges(0, n_nodes)
        hashes = words.hashes()
        word_idx = words.offsets[row] + position
        nodes = window_hashes(hashes, window - 1)[word_idx]
        edges = window_hashes(hashes, window)[word_idx]
        edges[position == n_nodes[row] - 1] = NO_EDGE
        locations = ((ids - ids[0]).view(np.uint64)[row], position.view(np.uint64))

        fingerprints = _visit_edge_fingerprints(
            edges,
            arrays.first_occurrence_mask(edges + row.view(np.uint64) * GOLDEN_RATIO_64),
        )
        local_graph = np.full(
            len(nodes),
            -1 - int(mix64(ids.view(np.uint64) + GOLDEN_RATIO_64).sum() >> 2),
        )
        yield _pack_visit_batches(
            local_graph,
            np.logical_or(*_find_path_boundaries(*fingerprints)),
            ids[0],
            (*fingerprints, *locations),
        )

        fingerprints = _visit_edge_fingerprints(
            edges, arrays.first_occurrence_mask(edges)
        )
        buckets = (nodes % n_buckets).astype(np.min_scalar_type(n_buckets))
        yield _pack_visit_batches(
            buckets, np.logical_or(*fingerprints), ids[0], (*fingerprints, *locations)
        )


def _visit_edge_fingerprints(
    edges: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each visit's incoming and outgoing edge fingerprints, for the edges in ``mask``."""
    fingerprints = np.maximum(edges >> (64 - FINGERPRINT_BITS), 1)
    outgoing = np.where(mask & (edges != NO_EDGE), fingerprints, NO_EDGE)
    return np.roll(outgoing, 1), outgoing


def _find_path_boundaries(
    incoming: np.ndarray, outgoing: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the visits that open a shared path and the visits that close one."""
    n_incoming = arrays.occurrence_counts(incoming) * (incoming != NO_EDGE)
    n_outgoing = arrays.occurrence_counts(outgoing) * (outgoing != NO_EDGE)
    n_both = arrays.occurrence_counts(mix64(incoming) + outgoing)
    is_branch = (n_incoming != n_both) | (n_outgoing != n_both)
    return is_branch & (n_outgoing > 1), is_branch & (n_incoming > 1)


def _pack_visit_batches(
    buckets: np.ndarray, mask: np.ndarray, first_id: int, visits: tuple[np.ndarray, ...]
) -> pa.RecordBatch:
    order = np.flatnonzero(mask)[np.argsort(buckets[mask], kind="stable")]
    offsets = arrays.run_offsets(buckets[order])
    header = {
        "bucket": buckets[order[offsets[:-1]]].astype(np.int64),
        "first_id": np.full(len(offsets) - 1, first_id),
        "n": np.diff(offsets),
    }
    packed = (arrays.pack_integers(field[order], offsets) for field in visits)
    return pa.record_batch(header | dict(zip(VISIT_FIELDS, packed)))


def _find_junctions(parcels: pa.Table) -> pa.Table:
    counts = parcels["n"].to_numpy()
    visits = {
        name: arrays.unpack_integers(parcels[name], counts) for name in VISIT_FIELDS
    }
    ids = np.repeat(parcels["first_id"].to_numpy(), counts) + visits["id_offset"].view(
        np.int64
    )
    opens, closes = _find_path_boundaries(visits["entering"], visits["leaving"])
    junction_idx = np.flatnonzero(opens | closes)
    return pa.table(
        {
            # Non-negative buckets form the global graph; each negative one is a block-local graph.
            "graph": np.full(len(junction_idx), min(parcels["bucket"][0].as_py(), 0)),
            "doc_id": ids[junction_idx],
            "position": visits["position"][junction_idx].astype(np.int32),
            "opens": opens[junction_idx],
            "closes": closes[junction_idx],
        }
    )


def _extract_valid_spans(
    block: pa.RecordBatch, words: WordSpans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each span that is within the bounds of its text."""
    row = arrays.parent_indices(
        pc.list_value_length(block["spans"]).fill_null(0).to_numpy()
    )
    start, end = (field.to_numpy() for field in block["spans"].flatten().flatten())
    in_bounds = end <= words.counts[row]
    return row[in_bounds], start[in_bounds], end[in_bounds]


def _digest_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches, BLOCK_BYTES):
        words = WordSpans.of(block["text"])
        row, start, end = _extract_valid_spans(block, words)
        data, offset = words.data.tobytes(), words.offsets[row]
        byte_ranges = zip(
            words.starts[offset + start].tolist(), words.ends[offset + end - 1].tolist()
        )
        digests = [
            hashlib.sha256(b" ".join(data[a:b].split())).digest()[:16]
            for a, b in byte_ranges
        ]
        columns = [
            block["doc_id"].take(row),
            start,
            end,
            pa.array(digests, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "end", "digest"])


def _strip_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for block in arrays.iter_text_blocks(batches, BLOCK_BYTES):
        words = WordSpans.of(block["text"])
        row, start, end = _extract_valid_spans(block, words)
        word_row = arrays.parent_indices(words.counts)
        offset = words.offsets[row]
        verified = arrays.range_mask(
            offset + start, offset + end - window + 1, len(word_row)
        )
        # Each document added a window to the graph only once, so remove its other occurrences too.
        windows = (
            window_hashes(words.hashes(), window)
            + word_row.view(np.uint64) * GOLDEN_RATIO_64
        )
        repeated = np.flatnonzero(pc.is_in(windows, pa.array(windows[verified])))
        repeated = repeated[repeated + window <= words.offsets[word_row[repeated] + 1]]
        drop_idx = np.flatnonzero(
            arrays.range_mask(repeated, repeated + window, len(word_row))
        )
        yield pa.record_batch(
            {"doc_id": block["doc_id"]}
            | _remove_words(words, drop_idx, word_row[drop_idx])
        )


def _remove_words(
    words: WordSpans, drop_idx: np.ndarray, drop_row: np.ndarray
) -> dict[str, object]:
    """Remove the words at ``drop_idx`` from their texts and return the result columns."""
    runs = arrays.run_offsets(drop_idx - np.arange(len(drop_idx)) + drop_row)
    row = drop_row[runs[:-1]]
    start = drop_idx[runs[:-1]]
    end = drop_idx[runs[1:] - 1] + 1
    text_run_offsets = row.searchsorted(np.arange(len(words.offsets)))

    byte_start = words.starts[start]
    byte_end = np.minimum(
        np.append(words.starts, len(words.data))[end], words.text_offsets[row + 1]
    )
    data = np.delete(
        words.data, arrays.concat_ranges(byte_start, byte_end - byte_start)
    )
    offsets = (
        words.text_offsets
        - arrays.lengths_to_offsets(byte_end - byte_start)[text_run_offsets]
    )
    removed = [(bound - words.offsets[row]).astype(np.int32) for bound in (start, end)]
    removed = pa.StructArray.from_arrays(removed, ["start", "end"])
    return {
        "text": arrays.to_binary_column(data, offsets),
        "n_words": words.counts,
        "n_removed": arrays.segment_sum(end - start, text_run_offsets),
        "removed": arrays.to_list_column(removed, text_run_offsets),
    }
