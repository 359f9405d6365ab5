"""Size-balanced sharding of row groups using longest-processing-time (LPT) scheduling.

LPT (Graham, 1969) assigns groups, largest first, to the least-loaded shard. The algorithm is
sequential, but groups of equal size are interchangeable, so a single task runs it on the size
histogram and outputs a quota per size and shard. B bytes of input have fewer than sqrt(2B) distinct
sizes. The groups themselves stay distributed, and each shard gets exactly the load it would get
from a single heap over all groups.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodwire.llm import arrays
from moodwire.llm.corpus import drop_null_ids, null_to_empty
from moodwire.llm.sums import assign_range_buckets, add_running_sums
from moodwire.operators.columns import named
from moodwire.operators.joins import salted_join
from moodwire.storage.scratch import materialize

# Among the groups with a given load, those ranked ``first`` to ``last`` are assigned to ``shard``.
QUOTAS_SCHEMA = pa.schema(
    {"load": pa.int64(), "shard": pa.int32(), "first": pa.int64(), "last": pa.int64()}
)
# Groups are joined to quotas in blocks of this many ranks, so a common load is not a hot join key.
RANKS_PER_BLOCK = 128


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Rows with the same ``group_col`` value (the text by default) get the same shard and adjacent
    slots. The result also contains ``doc_id``, ``size`` (text bytes plus one for a separator) and
    ``text_crc32``, which can be used to verify written shards.

    Null texts and group keys are treated as empty. A group larger than the target shard size is not
    split; the remaining groups are balanced across the other shards. Duplicate rows each get a
    slot, and rows with a null id are dropped. Ties are broken by a digest of the group key, so the
    assignment is deterministic.
    """
    if n_shards < 1:
        raise ValueError("there is at least one shard")
    text = null_to_empty(text_col)
    rows = drop_null_ids(docs, id_col).select(
        named(id_col).alias("doc_id"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(null_to_empty(group_col or text_col), 256)[1:32]).alias("group"),
    )
    rows = materialize(rows, "sizes")
    shards = schedule_groups(
        rows.groupBy("group").agg(F.sum("size").alias("load")), n_shards
    )
    assigned = salted_join(
        rows, materialize(shards.drop("load"), "schedule"), ["group"]
    )
    order_cols = ["group", "doc_id"]
    numbered = add_running_sums(
        assign_range_buckets(assigned, "shard", order_cols),
        "shard",
        order_cols,
        n=F.lit(1),
    )
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("n") - 1).alias("slot")
    )


def write_shards(
    docs: DataFrame, assignments: DataFrame, output_dir: str, id_col: str = "doc_id"
) -> None:
    """Write ``slot`` and ``row`` to a new Parquet directory, partitioned by shard, in slot order.

    ``assignments`` is the output of :func:`assign_shards`. Each shard is written by multiple tasks.
    """
    rows = docs.select(named(id_col).alias("doc_id"), F.struct("*").alias("row"))
    assigned = assignments.join(rows.dropDuplicates(["doc_id"]), "doc_id").select(
        "shard", "slot", "row"
    )
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def schedule_groups(groups: DataFrame, n_shards: int) -> DataFrame:
    """Add a ``shard`` column to rows with a binary ``group`` and a positive ``load``."""

    def emit_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return arrays.to_record_batches(
            _compute_quotas(arrays.iter_rows(batches), n_shards), QUOTAS_SCHEMA
        )

    groups = assign_range_buckets(groups, "load", ["group"])
    counts = (
        groups.groupBy("load")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("load"))
    )
    quotas = materialize(
        counts.mapInArrow(emit_quotas, from_arrow_schema(QUOTAS_SCHEMA)), "quotas"
    )
    blocks = quotas.withColumn(
        "block", F.explode(F.sequence(_block("first"), _block("last")))
    )
    return (
        add_running_sums(groups, "load", ["group"], rank=F.lit(1))
        .withColumn("block", _block("rank"))
        .join(blocks, ["load", "block"])
        .where(F.col("rank").between(F.col("first"), F.col("last")))
        .select("group", "load", "shard")
    )


def assign_to_least_loaded(
    sizes: Sequence[int], loads: Sequence[float], first: int = 0
) -> list[int]:
    """Greedily assign each size to the least-loaded shard and return the shard indices.

    Ties are broken in cyclic shard order, starting at ``first``.
    """
    heap = [
        (load, (shard - first) % len(loads), shard) for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    assignments = []
    for size in sizes:
        load, tiebreaker, shard = heap[0]
        heapq.heapreplace(heap, (load + size, tiebreaker, shard))
        assignments.append(shard)
    return assignments


def allocate_equal_sizes(size: int, count: int, loads: Sequence[int]) -> list[int]:
    """Return how many of ``count`` equal-sized items each shard receives.

    Matches :func:`assign_to_least_loaded` without iterating over every item.
    """
    # Allocate all but one item per shard by water-filling: the heap would raise every shard to this
    # level before adding to one above it. The reserved items compensate for rounding up.
    bulk_load = max(0, count - len(loads)) * size
    level = min(
        (bulk_load + prefix_sum) // n
        for n, prefix_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    allocated = [max(0, level - load + size - 1) // size for load in loads]
    new_loads = [load + n * size for load, n in zip(loads, allocated)]
    for shard in assign_to_least_loaded([size] * (count - sum(allocated)), new_loads):
        allocated[shard] += 1
    return allocated


def _compute_quotas(counts: Iterable[dict], n_shards: int) -> Iterator[dict]:
    loads = [0] * n_shards
    for row in counts:
        size, n_assigned = row["load"], 0
        for shard, n in enumerate(allocate_equal_sizes(size, row["count"], loads)):
            if n:
                yield {
                    "load": size,
                    "shard": shard,
                    "first": n_assigned + 1,
                    "last": n_assigned + n,
                }
                loads[shard] += n * size
                n_assigned += n


def _block(rank_col: str) -> Column:
    return F.floor(F.col(rank_col) / RANKS_PER_BLOCK)
