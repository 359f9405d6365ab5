"""Iterative score propagation between posts and words, without reshuffling the posts.

Posts are packed into blocks of bounded size, and each distinct word in a block gets a dictionary
index, its ``slot``. Each iteration shuffles one row per block and slot, regardless of how many
posts in the block contain the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodwire.settings import BLOCK_WORDS, get_shuffle_partitions
from moodwire.sources.tables import create_local_dataframe
from moodwire.storage.scratch import cached, checkpoint

# ``slots`` packs one int32 per unlisted word per post. The last three pack one int64 per post.
BLOCK_SCHEMA = pa.schema(
    {
        "words": pa.list_(pa.string()),
        "slots": pa.binary(),
        "n_unlisted": pa.binary(),
        "n_words": pa.binary(),
        "sentiment": pa.binary(),
    }
)
SLOT_SCORES_SCHEMA = "block bigint, slot int, score double"
SLOT_SUMS_SCHEMA = "block bigint, slot int, word string, n_posts bigint, total double"


def propagate_scores(posts: DataFrame, n_iterations: int) -> DataFrame:
    """Compute ``n_posts`` and ``score`` for each ``word`` in the posts' ``unlisted`` arrays.

    A post's score is the sum of its ``sentiment`` and its unlisted words' scores, divided by
    ``n_words``. Word scores start at 0, and each iteration sets a word's score to the mean score
    of the posts that contain it.
    """
    blocks = _pack_blocks(posts)
    word_window = Window.partitionBy("word")
    score = F.sum("total").over(word_window) / F.sum("n_posts").over(word_window)
    partitioned = blocks.repartition(
        get_shuffle_partitions(blocks), "block"
    ).sortWithinPartitions("block")
    with cached(partitioned):
        slot_sums = _compute_slot_sums(
            partitioned,
            create_local_dataframe(posts.sparkSession, [], SLOT_SCORES_SCHEMA),
        )
        for _ in range(n_iterations - 1):
            slot_sums = _compute_slot_sums(
                partitioned, slot_sums.select("block", "slot", score.alias("score"))
            )
    n_posts = F.sum("n_posts")
    return slot_sums.groupBy("word").agg(
        n_posts.alias("n_posts"), (F.sum("total") / n_posts).alias("score")
    )


def _pack_blocks(posts: DataFrame) -> DataFrame:
    """Pack posts into one row per block, checkpointing the result to keep ``block`` ids stable."""
    words_per_block = BLOCK_WORDS.of(posts.sparkSession)

    def build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        encoded = (
            pc.list_flatten(table["unlisted"]).combine_chunks().dictionary_encode()
        )
        post_columns = (
            pc.list_value_length(table["unlisted"]),
            table["n_words"],
            table["sentiment"],
        )
        int_arrays = [
            encoded.indices,
            *(column.cast(pa.int64()) for column in post_columns),
        ]
        words = pa.ListArray.from_arrays(
            [0, len(encoded.dictionary)], encoded.dictionary
        )
        return pa.record_batch(
            [words, *([a.to_numpy().tobytes()] for a in int_arrays)],
            schema=BLOCK_SCHEMA,
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_words = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            n_buffered_words += len(batch["unlisted"].flatten())
            if n_buffered_words >= words_per_block:
                yield build_block(buffer)
                buffer, n_buffered_words = [], 0
        if buffer:
            yield build_block(buffer)

    posts_with_unlisted = posts.where(F.size("unlisted") > 0).select(
        "unlisted", "n_words", "sentiment"
    )
    blocks = posts_with_unlisted.mapInArrow(
        pack_partition, from_arrow_schema(BLOCK_SCHEMA)
    )
    return checkpoint(blocks.withColumn("block", F.monotonically_increasing_id()))


def _compute_slot_sums(blocks: DataFrame, scores: DataFrame) -> DataFrame:
    """For each block and slot, count the posts containing the word and sum their scores."""

    def aggregate_block(block: pa.Table, block_scores: pa.Table) -> pa.Table:
        def unpack_column(name: str, dtype: type = np.int64) -> np.ndarray:
            return np.frombuffer(block[name][0].as_buffer(), dtype)

        words = block["words"][0].values
        slots = unpack_column("slots", np.int32)
        n_unlisted = unpack_column("n_unlisted")
        word_scores = np.zeros(len(words))
        word_scores[block_scores["slot"].to_numpy()] = block_scores["score"].to_numpy()
        unlisted_sum = np.add.reduceat(
            word_scores[slots], n_unlisted.cumsum() - n_unlisted
        )
        post_scores = (unpack_column("sentiment") + unlisted_sum) / unpack_column(
            "n_words"
        )
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(words)),
                "slot": np.arange(len(words), dtype=np.int32),
                "word": words,
                "n_posts": np.bincount(slots),
                "total": np.bincount(slots, post_scores.repeat(n_unlisted)),
            }
        )

    cogrouped = blocks.groupBy("block").cogroup(scores.groupBy("block"))
    return checkpoint(cogrouped.applyInArrow(aggregate_block, SLOT_SUMS_SCHEMA))
