"""Format chat logs as training text, dropping conversations that are prefixes of others.

A service that logs the full history with every request stores a conversation once per exchange,
each entry a prefix of the next. Training on all of them would repeat the opening turns many times.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.corpus import drop_null_ids, null_to_empty, to_valid_utf8
from moodwire.llm.sums import assign_range_buckets, add_running_sums
from moodwire.operators.joins import lookup_join
from moodwire.storage.scratch import materialize

UNKNOWN_ROLE = "unknown"
MAX_TURN = 2**63 - 1
TURN_ORDER = ["turn", "digest"]
PREFIX_KEY = ["position", "hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as opener, role, ``after_role``, text, closer, ``after_turn``.

    Defaults to the ChatML format.
    """

    opener: str = "<|im_start|>"
    after_role: str = "\n"
    closer: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def defuse(self, text: Column) -> Column:
        """Escape turn markers with a space after their first character to prevent injection."""
        markers = [
            marker for marker in (self.opener, self.closer) if len(marker.strip()) > 1
        ]
        return reduce(
            lambda acc, m: F.replace(acc, F.lit(m), F.lit(f"{m[0]} {m[1:]}")),
            markers,
            text,
        )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 512
) -> DataFrame:
    """Render the conversations that are not a strict prefix of another conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, ``part``, ``n_turns``
    (per part), ``n_copies`` (per conversation), ``text`` and ``trained_spans``, the character
    ranges to compute the loss on. Conversations longer than ``turns_per_part`` turns are split
    into parts, numbered from 0, to bound the row size.

    Turn numbers are used only for ordering. Identical conversations are deduplicated, keeping the
    smallest id. Duplicate rows count as one turn, and ties on turn number are broken by digest.
    Null turn numbers sort last, a null role becomes ``unknown`` and null text is treated as empty.
    Rows with a null ``conv_id`` are dropped.
    """
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = null_to_empty("text")
    turns = drop_null_ids(turns, "conv_id").select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(MAX_TURN)).alias("turn"),
        F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)[1:32].alias(
            "digest"
        ),
        role.alias("role"),
        to_valid_utf8("text").alias("text"),
    )
    prefixes = materialize(_add_prefix_hashes(turns), "prefixes")
    part = F.floor((F.col("position") - 1) / turns_per_part).alias("part")
    overflow_turns = prefixes.select("conv_id", *TURN_ORDER, part).filter("part > 0")
    retained_parts = _drop_prefix_conversations(prefixes).select(
        "conv_id",
        F.explode(F.sequence(F.lit(0).cast("long"), part)).alias("part"),
        "n_copies",
    )
    grouped_turns = (
        lookup_join(turns, overflow_turns, ["conv_id", *TURN_ORDER], "left")
        .groupBy("conv_id", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(
            F.sort_array(F.collect_set(F.struct(*TURN_ORDER, "role", "text"))).alias(
                "turns"
            )
        )
    )
    return _render(grouped_turns.join(retained_parts, ["conv_id", "part"]), template)


def _add_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's 1-based ``position`` and two rolling hashes of the conversation prefix."""
    bucketed = assign_range_buckets(
        turns.select("conv_id", *TURN_ORDER).distinct(), "conv_id", TURN_ORDER
    )
    numbered = add_running_sums(bucketed, "conv_id", TURN_ORDER, position=F.lit(1))
    # A sum of (position, content) hashes composes across range buckets; decimals avoid overflow.
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "position", "digest").cast("decimal(20, 0)")
        for name in PREFIX_KEY[1:]
    }
    return add_running_sums(numbered, "conv_id", TURN_ORDER, **turn_hashes)


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    conversations = prefixes.groupBy("conv_id").agg(
        *(F.max_by(c, "position").alias(c) for c in PREFIX_KEY)
    )
    deduplicated = conversations.groupBy(*PREFIX_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_copies")
    )
    # A conversation is a strict prefix if more conversations start with it than are equal to it.
    prefix_counts = prefixes.groupBy(F.struct(*PREFIX_KEY).alias("prefix")).count()
    is_strict_prefix = (F.struct(*PREFIX_KEY) == F.col("prefix")) & (
        F.col("count") > F.col("n_copies")
    )
    return deduplicated.join(prefix_counts, is_strict_prefix, "left_anti")


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = (
            F.lit(template.opener),
            template.defuse(turn["role"]),
            F.lit(template.after_role),
        )
        return F.struct(
            F.concat(*header).alias("head"),
            F.concat(template.defuse(turn["text"]), F.lit(template.closer)).alias(
                "body"
            ),
            (turn["role"] == template.trained_role).alias("is_trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        span = F.struct(
            start.alias("start"), (start + F.length(turn["body"])).alias("end")
        )
        spans = F.when(turn["is_trained"], F.array_append(acc["spans"], span))
        next_offset = span["end"] + len(template.after_turn)
        return F.struct(
            next_offset.alias("at"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_acc = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    turn_texts = F.transform(
        "turns", lambda t: F.concat(t.head, t.body, F.lit(template.after_turn))
    )
    return parts.withColumn("turns", F.transform("turns", render_turn)).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        "n_copies",
        F.array_join(turn_texts, "").alias("text"),
        F.aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )
