"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are hash-partitioned by id into pools of a few hundred sequences, which also mixes the
sources. Each pool is tokenised and packed in one task, so token ids are never shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm import arrays
from moodwire.llm.corpus import select_id_and_text, to_valid_utf8, estimate_text_bytes
from moodwire.llm.tokenizer import load_encoder
from moodwire.settings import MIB

ID_BYTES = 4
PIECES_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    ids binary"""


class Piece(NamedTuple):
    """A contiguous span of one document's tokens."""

    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
    pool_bytes: int = 2 * MIB,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and pack it into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` in that document,
    the document's token count (``doc_tokens``), the piece's ``sequence_id`` and ``offset``, and its
    token ``ids`` as little-endian 32-bit integers. Every token belongs to exactly one piece.
    Sequence ids are not consecutive.

    A document is split only if it is longer than a sequence, or if keeping it whole would push the
    padding ratio above ``max_padding``. A null or empty text yields only ``end_id``. Duplicate rows
    are packed once, and rows with a null id are dropped. Ties are broken by id, so the output is
    deterministic.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError("the capacity is positive, and max_padding a share below 1")
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", to_valid_utf8("text")
    )
    n_pools = max(1, estimate_text_bytes(texts) // pool_bytes)
    pack_partition = partial(
        _pack_pools,
        definition=Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id=end_id,
        capacity=capacity,
        max_padding=max_padding,
        n_pools=n_pools,
    )
    pooled = texts.withColumn("pool", F.pmod(F.xxhash64("doc_id"), F.lit(n_pools)))
    sorted_pools = pooled.repartition("pool").sortWithinPartitions(
        "pool", "doc_id", "text"
    )
    return sorted_pools.mapInArrow(pack_partition, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate pieces into ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, in which case it
    already fills a shorter batch shape. ``n_tokens`` excludes the padding.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(token_ids, (padded_length * ID_BYTES).cast("int"), padding).alias("ids"),
    )


def largest_differencing(
    sizes: Sequence[int], n_windows: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Balance sizes across windows with Karmarkar-Karp, returning (load, item indices) per window.

    Each size starts as its own partial partition. The two most imbalanced partitions are merged,
    pairing the fullest window of one with the emptiest of the other, until one remains. A partition
    is a heap of its non-empty windows, so a merge only iterates over the smaller partition.
    """
    partitions = [(-size, i, size, [(size, (i,))]) for i, size in enumerate(sizes)]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_load, left = heapq.heappop(partitions)
        _, _, right_max_load, right = heapq.heappop(partitions)
        smaller, windows = sorted((left, right), key=len)
        smaller.sort(reverse=True)
        n_empty = n_windows - len(windows)
        for i in range(n_empty, len(smaller)):
            load, members = heapq.heappop(windows)
            smaller[i] = (smaller[i][0] + load, smaller[i][1] + members)
        for window in smaller:
            heapq.heappush(windows, window)
        max_load = max(max_load, right_max_load, max(smaller)[0])
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, windows))
    return partitions[0][3] if partitions else []


def plan_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Bin-pack documents with the given token counts and return the pieces in each window.

    Differencing starts with the minimum possible number of windows and adds more while any window
    exceeds capacity. Once ``max_padding`` allows no more, overfull windows are split at capacity
    and finalised, and the overflow is repacked with the remaining pieces.
    """
    pieces = [
        Piece(min(capacity, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    full_windows = [[piece] for piece in pieces if piece.length == capacity]
    pending = [piece for piece in pieces if piece.length < capacity]
    n_windows = math.ceil(sum(lengths) / capacity)
    max_windows = max(n_windows, int(sum(lengths) / (1 - max_padding) / capacity))
    while True:
        assignments = largest_differencing(
            [piece.length for piece in pending], n_windows - len(full_windows)
        )
        windows = [sorted(pending[i] for i in members) for _, members in assignments]
        excess_tokens = sum(max(0, load - capacity) for load, _ in assignments)
        if not excess_tokens:
            return full_windows + windows
        if n_windows < max_windows:
            n_windows = min(
                max_windows, n_windows + math.ceil(excess_tokens / capacity)
            )
            continue
        pending = []
        for window in windows:
            packed, overflow = _split_window(window, capacity)
            full_windows += [packed] if overflow else []
            pending += overflow or packed


def _split_window(
    window: list[Piece], remaining_capacity: int
) -> tuple[list[Piece], list[Piece]]:
    packed, overflow = [], []
    for length, document, start in window:
        n_packed = min(length, remaining_capacity)
        remaining_capacity -= n_packed
        if n_packed:
            packed.append(Piece(n_packed, document, start))
        if n_packed < length:
            overflow.append(Piece(length - n_packed, document, start + n_packed))
    return packed, overflow


def _pack_pools(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    end_id: int,
    capacity: int,
    max_padding: float,
    n_pools: int,
) -> Iterator[pa.RecordBatch]:
    encode = None
    for pool, rows in arrays.iter_row_groups(batches, "pool"):
        encode = encode or load_encoder(definition)
        texts = {row["doc_id"]: row["text"] for row in rows}
        token_ids = [
            np.append(encode(text), np.uint32(end_id)) for text in texts.values()
        ]
        doc_lengths = [len(tokens) for tokens in token_ids]
        windows = plan_windows(doc_lengths, capacity, max_padding)

        pieces = [piece for window in windows for piece in window]
        lengths, doc_indices, starts = np.array(pieces).T
        n_pieces = [len(window) for window in windows]
        window_indices = arrays.parent_indices(n_pieces)
        token_offsets = arrays.lengths_to_offsets(lengths)
        packed_ids = np.concatenate(
            [token_ids[doc][start : start + n] for n, doc, start in pieces]
        )
        yield pa.record_batch(
            {
                "doc_id": np.array(list(texts))[doc_indices],
                "start": starts,
                "length": lengths,
                "doc_tokens": np.array(doc_lengths)[doc_indices],
                "sequence_id": window_indices * n_pools + pool,
                "offset": token_offsets[:-1]
                - token_offsets[arrays.lengths_to_offsets(n_pieces)[window_indices]],
                "ids": arrays.to_binary_column(
                    packed_ids.astype("<u4"), token_offsets * ID_BYTES
                ),
            }
        )
