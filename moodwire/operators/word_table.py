"""Word-to-value lookups for array columns of words."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from moodwire.functions.measures import total
from moodwire.functions.text import fingerprint
from moodwire.operators.columns import with_struct_fields
from moodwire.operators.joins import choose_join_strategy, deterministic_row_hash
from moodwire.settings import MAX_INLINE_BYTES, get_shuffle_partitions
from moodwire.storage.scratch import materialize

TYPICAL_ENTRY_BYTES = 128
GROUPS_PER_PARTITION = 16


class WordLookupTable:
    """A lookup table of ``word`` and ``value`` with one row per word.

    A table within the inline size limit is embedded in the query plan as a literal, so lookups
    need no shuffle or Python UDF. A larger table is joined instead. Both strategies scan the input
    once without materializing it, support streaming DataFrames, and return the same result.
    """

    def __init__(self, entries: DataFrame):
        self.entries = entries.select("word", "value")
        self._value_of = _build_inline_lookup(self.entries)
        if self._value_of is None:
            self.entries = materialize(self.entries, "word-table")
            self._join = choose_join_strategy(self.entries)

    def look_up(self, df: DataFrame, words_col: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, an array of each word's value, with null for unmatched words."""
        if self._value_of:
            return df.withColumn(output_col, F.transform(words_col, self._value_of))
        return self._joined(df, words_col).select(
            "row.*", F.col("values").alias(output_col)
        )

    def sum_up(
        self,
        df: DataFrame,
        words_col: Column,
        terms: Mapping[str, Callable[[Column], Column]],
        sum_type: str,
    ) -> DataFrame:
        """Add one column per term, summed over the row's matched word values (0 if none match)."""

        def accumulate(acc: Column, value: Column) -> Column:
            return F.struct(
                *((acc[name] + terms[name](value)).alias(name) for name in terms)
            )

        zeros = F.struct(*(F.lit(0).cast(sum_type).alias(name) for name in terms))
        sums = F.aggregate(F.array_compact("_values"), zeros, accumulate)
        return with_struct_fields(self.look_up(df, words_col, "_values"), sums).drop(
            "_values"
        )

    def _joined(self, df: DataFrame, words_col: Column) -> DataFrame:
        """Return each input ``row`` with the ``values`` of its words, looked up by a join.

        The row payload is attached only to its first token, so it is not shuffled once per word.
        """
        salted = df.select(F.struct("*"), words_col, deterministic_row_hash(df)).toDF(
            "row", "words", "salt"
        )
        key = F.concat(
            fingerprint("words"), F.col("salt").cast("string").cast("binary")
        )
        tokens = (
            salted.withColumn("key", key)
            .select("key", "row", F.posexplode_outer("words").alias("position", "word"))
            .withColumn(
                "row", F.when(F.coalesce("position", F.lit(0)) == 0, F.col("row"))
            )
        )
        return _collect_token_values(
            self._join(tokens, self.entries, ["word"], "left").drop("word")
        )


def _collect_token_values(tokens: DataFrame) -> DataFrame:
    # Use a grouped map because a streaming aggregation would be stateful and delay its output.
    schema = StructType([tokens.schema["row"]])
    schema.add("values", ArrayType(tokens.schema["value"].dataType))
    arrow_schema = to_arrow_schema(schema)

    def reassemble_rows(group: pa.Table) -> pa.Table:
        group = group.sort_by([("key", "ascending"), ("position", "ascending")])
        key_ids = pc.dictionary_encode(group["key"].combine_chunks()).indices.to_numpy()
        positions = group["position"].fill_null(-1).to_numpy()
        is_first = (np.diff(key_ids, prepend=-1) != 0) | (
            np.diff(positions, prepend=-1) != 0
        )
        word_idx = np.flatnonzero(is_first & (positions >= 0))
        offsets = (
            key_ids[word_idx].searchsorted(np.arange(key_ids[-1] + 2)).astype(np.int32)
        )
        values = pa.ListArray.from_arrays(
            offsets, group["value"].combine_chunks().take(word_idx)
        )
        row_idx = np.flatnonzero(group["row"].is_valid())
        columns = {
            "row": group["row"].take(row_idx),
            "values": values.take(key_ids[row_idx]),
        }
        return pa.table(columns).cast(arrow_schema)

    group_id = F.pmod(
        F.xxhash64("key"), F.lit(GROUPS_PER_PARTITION * get_shuffle_partitions(tokens))
    )
    return (
        tokens.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(reassemble_rows, schema)
    )


def _build_inline_lookup(entries: DataFrame) -> Callable[[Column], Column] | None:
    """Return a word-to-value expression builder, or None if the entries exceed the inline limit.

    Spark map lookups are linear scans, so instead of one map with thousands of words, the literal
    is a hash table: an array of small maps indexed by the word's hash.
    """
    max_bytes = MAX_INLINE_BYTES.of(entries.sparkSession)
    entry_json = F.to_json(F.create_map("word", "value"))
    # Fast path: this many entries of at most typical size always fit, so the total size does not
    # need to be computed.
    max_entries = max_bytes // TYPICAL_ENTRY_BYTES
    json_if_small = F.when(
        F.octet_length(entry_json) <= TYPICAL_ENTRY_BYTES, entry_json
    )
    rows = entries.select(F.hash("word"), json_if_small).take(max_entries + 1)
    if len(rows) > max_entries or any(json_str is None for _, json_str in rows):
        if entries.agg(total(F.octet_length(entry_json))).first()[0] > max_bytes:
            return None
        rows = entries.select(F.hash("word"), entry_json).collect()

    mask = 2 ** len(rows).bit_length() - 1
    bucket_pairs: list[list[str]] = [[] for _ in range(mask + 1)]
    for word_hash, json_str in rows:
        bucket_pairs[word_hash & mask].append(json_str[1:-1])
    maps_json = ",".join(
        "{" + ",".join(pairs) + "}" if pairs else "null" for pairs in bucket_pairs
    )
    map_type = MapType(StringType(), entries.schema["value"].dataType)
    buckets = F.from_json(F.lit(f"[{maps_json}]"), ArrayType(map_type))
    return lambda word: F.get(buckets, F.hash(word).bitwiseAND(mask))[word]
