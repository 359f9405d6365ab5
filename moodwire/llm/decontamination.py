"""Detect benchmark items that have leaked into documents, either verbatim or paraphrased.

1. Split documents and items into passages, weighted by an IDF computed over both.
2. Fit a latent space with a randomised SVD of all item and document passages.
3. Search every document passage against the items by cosine similarity in that space.
4. Verify each candidate using the longest common subsequence (LCS) of the item's words and the
   surrounding text. A weaker match counts only if the item's answer is also present.

Documents are never shuffled. Instead, the items are sent to the tasks in size-based shards. Steps 1
and 2 read the documents' terms, which are materialized once in shared storage at two bytes per word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodwire.llm import arrays
from moodwire.llm.corpus import (
    select_id_and_text,
    drop_null_ids,
    to_valid_utf8,
    estimate_text_bytes,
    exclude_ids,
)
from moodwire.llm.latent_space import (
    BLOCK_BYTES,
    N_TERMS,
    PASSAGE_WORDS,
    LatentSpace,
    HashedPassages,
    encode_terms,
    fit_latent_space,
    compute_idf,
    hash_normalised_words,
)
from moodwire.operators.columns import named
from moodwire.operators.ranking import top_k_per_group
from moodwire.settings import MIB, IntSetting
from moodwire.storage.scratch import materialize

# Target size of a benchmark shard. Shards are indexed and sent to the tasks one at a time.
SHARD_BYTES = IntSetting("spark.moodwire.llm.benchmarkShardBytes", 4 * MIB)
# Each SVD task outputs a full basis, so its input should be several times that size.
FIT_TASK_BYTES = 128 * MIB
SCORES_PER_BATCH = 2**21
# Approximate number of context words per batch when prefiltering candidates.
PREFILTER_BATCH_WORDS = 2**15
SCREEN_SLOTS = 2**20
# The prefilter sums weights in a different order from the exact check and must never be stricter.
ROUNDING_MARGIN = 1e-3
CLOSING_WORDS = 3
LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "near_word": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakConfig:
    """Leak detection thresholds and candidate search parameters.

    ``min_overlap`` is the fraction of an item's words that must appear in order within one window;
    ``min_overlap_with_answer`` applies instead if the window also contains the answer. In both
    cases the matched words must account for ``min_weight`` of the item's squared IDF, because
    common words can align by chance. A verbatim match of ``min_quote`` consecutive words is a leak
    regardless of item length. Items shorter than ``min_words`` are inconclusive and are ignored.
    The latent space has ``rank`` dimensions and is fitted on all item and document passages.
    """

    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_weight: float = 1 / 3
    min_quote: int = 13
    min_words: int = 6
    min_cosine: float = 0.2
    rank: int = 128


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakConfig = LeakConfig(),
    answer_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    Each row has both ids, ``near_word`` (the approximate word offset of the match), ``cosine`` (the
    candidate's similarity), ``overlap`` and ``has_answer``. Without ``answer_col``, an item's last
    three words are used as its answer, as in completion tasks. Matching ignores case and
    punctuation, and treats each character as a word in scripts without spaces.

    Null and empty texts never match, on either side. Items with a null id are still searched, but
    documents with a null id are skipped. Duplicate documents and items produce a single row.
    """
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", to_valid_utf8("text")
    )
    answer = to_valid_utf8(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        to_valid_utf8("text").alias("text"),
        answer.alias("answer"),
    ).distinct()
    items = materialize(items, "benchmark")
    item_bytes = estimate_text_bytes(
        items.select(F.concat_ws("", "text", "answer").alias("text"))
    )
    n_shards = max(1, math.ceil(item_bytes / SHARD_BYTES.of(docs.sparkSession)))

    texts_with_size = texts.select("text", F.octet_length("text").alias("n_bytes"))
    corpus = materialize(encode_terms(texts_with_size), "terms")
    idf, _ = compute_idf(
        corpus.select("terms").union(encode_terms(items.select("text")))
    )
    text_bytes = corpus.agg(F.sum("n_bytes")).first()[0] or 1
    n_tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism, text_bytes // FIT_TASK_BYTES
    )
    # The corpus supplies word co-occurrence statistics, but must not outweigh the items in the fit.
    corpus_weight = min(1.0, item_bytes / n_shards / text_bytes)
    background = corpus.select("terms", F.lit(corpus_weight).alias("weight")).coalesce(
        n_tasks
    )

    def search_shard(shard_id: int) -> DataFrame:
        shard = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_shards)) == shard_id
        )
        weighted_terms = background.union(
            encode_terms(shard).select("terms", F.lit(1.0))
        )
        space = fit_latent_space(weighted_terms, idf, config.rank)
        index = BenchmarkIndex.of(shard.toArrow(), space, config)
        return materialize(
            texts.mapInArrow(index.search, from_arrow_schema(LEAKS_SCHEMA)), "leaks"
        )

    leaks = reduce(DataFrame.union, map(search_shard, range(n_shards)))
    return _select_strongest_leaks(leaks, ["doc_id", "item_id"])


def flag_contaminated(
    docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the strongest leak (or nulls) per row with a non-null id."""
    strongest_leaks = _select_strongest_leaks(leaks, ["doc_id"])
    doc_ids = drop_null_ids(docs, id_col).select(named(id_col).alias("doc_id"))
    joined = doc_ids.join(strongest_leaks, "doc_id", "left")
    contaminated = F.col("overlap").isNotNull().alias("contaminated")
    return joined.select("doc_id", contaminated, *strongest_leaks.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakConfig = LeakConfig(),
    answer_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows with a null id or a leak reported by :func:`find_leaks`, preserving all columns."""
    leaks = find_leaks(docs, benchmark, config, answer_col, id_col, text_col)
    return exclude_ids(docs, leaks, id_col)


def lcs_length(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel algorithm (Hyyrö, 2004)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(pattern)) - 1
    for match_mask in filter(None, map(match_masks.get, text)):
        matched_bits = row & match_mask
        row = ((row + matched_bits) | (row - matched_bits)) & full_mask
    return len(pattern) - row.bit_count()


@dataclass(frozen=True)
class BenchmarkIndex:
    """In-memory search index over one benchmark shard, queried within a task."""

    item_ids: list[int | None]
    passages: HashedPassages
    answers: list[bytes]
    weights: np.ndarray
    probes: np.ndarray
    floors: np.ndarray
    space: LatentSpace
    rules: LeakConfig

    @classmethod
    def of(
        cls, items: pa.Table, space: LatentSpace, config: LeakConfig
    ) -> BenchmarkIndex:
        """Build an index from a table of ``item_id``, ``text`` and ``answer``."""
        passages = HashedPassages.of(items["text"])
        words, offsets = hash_normalised_words(items["answer"].fill_null(""))
        answers = [
            (
                words[offsets[i] : offsets[i + 1]]
                if has_answer
                else passages.words_of(i)[-CLOSING_WORDS:]
            )
            for i, has_answer in enumerate(items["answer"].is_valid().to_pylist())
        ]
        # Rescale so that an exact copy scores 1, however much of the passage SVD truncation discards.
        vectors = space.embed(passages)
        probes = vectors / np.maximum((vectors**2).sum(axis=1, keepdims=True), 1e-12)
        # Surrounding words dilute a short item's similarity, so lower its cosine threshold.
        n_words = np.diff(passages.word_offsets)[passages.row]
        fill_ratio = np.minimum(n_words - passages.start, PASSAGE_WORDS) / PASSAGE_WORDS
        thresholds = np.where(
            n_words < config.min_words, np.inf, config.min_cosine * np.sqrt(fill_ratio)
        )
        item_ids, answers = items["item_id"].to_pylist(), [
            answer.tobytes() for answer in answers
        ]
        weights = space.idf[passages.words % N_TERMS] ** 2
        for item_weights in np.split(weights, passages.word_offsets[1:-1]):
            item_weights /= item_weights.sum() or 1
        return cls(
            item_ids,
            passages,
            answers,
            weights,
            probes,
            thresholds.astype(np.float32),
            space,
            config,
        )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the leaks found in record batches of ``doc_id`` and ``text``."""
        for block in arrays.iter_text_blocks(batches, BLOCK_BYTES):
            passages = HashedPassages.of(block["text"])
            doc_ids = block["doc_id"].to_pylist()
            leaks = {}
            for cosine, row, start, item in sorted(
                self.candidates(passages), reverse=True
            ):
                if (row, item) not in leaks:
                    if leak := self._verify(passages.words_of(row), start, item):
                        leaks[row, item] = leak | {
                            "doc_id": doc_ids[row],
                            "cosine": min(cosine, 1.0),
                        }
            yield pa.RecordBatch.from_pylist(list(leaks.values()), LEAKS_SCHEMA)

    def candidates(
        self, passages: HashedPassages
    ) -> Iterator[tuple[float, int, int, int]]:
        """Yield (cosine, row, start word, item) for each passage similar to an item's passage.

        Candidates whose context window has too few of the item's words to be a leak are skipped.
        """
        vectors = self.space.embed(passages)
        batch_size = max(1, SCORES_PER_BATCH // max(1, len(self.probes)))
        for batch_start in range(0, len(vectors), batch_size):
            cosines = vectors[batch_start : batch_start + batch_size] @ self.probes.T
            hits = np.flatnonzero(cosines >= self.floors)
            passage_idx, probe_idx = np.unravel_index(hits, cosines.shape)
            locations = (
                passages.row[batch_start + passage_idx],
                passages.start[batch_start + passage_idx],
            )
            columns = (cosines.ravel()[hits], *locations, self.passages.row[probe_idx])
            keep_mask = self._screen(passages, *columns[1:])
            yield from zip(*(column[keep_mask].tolist() for column in columns))

    def _screen(
        self,
        passages: HashedPassages,
        rows: np.ndarray,
        starts: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidates that may pass :meth:`_verify`, with no false negatives."""
        item_lengths = (
            self.passages.word_offsets[items + 1] - self.passages.word_offsets[items]
        )
        text_starts = passages.word_offsets[rows]
        text_ends = passages.word_offsets[rows + 1]
        window_starts = text_starts + np.maximum(starts - item_lengths, 0)
        window_lengths = (
            np.minimum(text_starts + starts + PASSAGE_WORDS + item_lengths, text_ends)
            - window_starts
        )
        batch_ids = (
            arrays.lengths_to_offsets(window_lengths + item_lengths)[:-1]
            // PREFILTER_BATCH_WORDS
        )
        keep_mask = np.zeros(len(items), bool)
        for bounds in pairwise(arrays.run_offsets(batch_ids).tolist()):
            batch = slice(*bounds)
            window_words = passages.words[
                arrays.concat_ranges(window_starts[batch], window_lengths[batch])
            ]
            word_idx = arrays.concat_ranges(
                self.passages.word_offsets[items[batch]], item_lengths[batch]
            )
            present = _approx_membership_mask(
                self.passages.words[word_idx],
                item_lengths[batch],
                window_words,
                window_lengths[batch],
            )
            offsets = arrays.lengths_to_offsets(item_lengths[batch])
            run_lengths = np.diff(arrays.run_offsets(present))
            matched_weight = (
                arrays.segment_sum(self.weights[word_idx] * present, offsets)
                + ROUNDING_MARGIN
            )
            in_quote = (
                np.repeat(run_lengths, run_lengths) * present >= self.rules.min_quote
            )
            keep_mask[batch] = (
                matched_weight >= self.rules.min_weight
            ) | arrays.segment_sum(in_quote, offsets)
        return keep_mask

    def _verify(self, words: np.ndarray, start: int, item: int) -> dict | None:
        item_words = self.passages.words_of(item)
        answer = self.answers[item]
        config = self.rules
        weights = self.weights[self.passages.word_offsets[item] :][: len(item_words)]
        window_words = words[
            max(0, start - len(item_words)) : start + PASSAGE_WORDS + len(item_words)
        ]
        present = bytes(
            map(set(window_words.tolist()).__contains__, item_words.tolist())
        )
        meets_min_weight = weights @ np.frombuffer(present, bool) >= config.min_weight
        may_be_quoted = b"\1" * config.min_quote in present
        is_quoted = may_be_quoted and _has_common_ngram(
            item_words, window_words, config.min_quote
        )
        if not (meets_min_weight or is_quoted):
            return None

        overlap = lcs_length(item_words.tolist(), window_words.tolist()) / len(
            item_words
        )
        has_answer = bool(answer) and answer in window_words.tobytes()
        required_overlap = (
            config.min_overlap_with_answer if has_answer else config.min_overlap
        )
        if overlap < required_overlap and not is_quoted:
            return None
        leak = {"near_word": start, "overlap": overlap, "has_answer": has_answer}
        return leak | {"item_id": self.item_ids[item]}


def _approx_membership_mask(
    query_words: np.ndarray,
    query_lengths: np.ndarray,
    window_words: np.ndarray,
    window_lengths: np.ndarray,
) -> np.ndarray:
    """Flag the words of each query that occur in its paired window. False positives are possible."""
    bitmap = np.zeros(SCREEN_SLOTS, bool)
    bitmap[
        (window_words.view(np.int64) + arrays.parent_indices(window_lengths))
        & (SCREEN_SLOTS - 1)
    ] = True
    return bitmap[
        (query_words.view(np.int64) + arrays.parent_indices(query_lengths))
        & (SCREEN_SLOTS - 1)
    ]


def _has_common_ngram(left: np.ndarray, right: np.ndarray, length: int) -> bool:
    right_bytes = right.tobytes()
    return any(
        left[i : i + length].tobytes() in right_bytes
        for i in range(len(left) - length + 1)
    )


def _select_strongest_leaks(leaks: DataFrame, keys: list[str]) -> DataFrame:
    order = [F.desc("overlap"), F.asc_nulls_last("item_id"), "near_word"]
    return top_k_per_group(leaks, keys, order, 1).drop("rank_no")
