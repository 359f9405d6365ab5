"""Helpers for running micro-batch streams and writing their batches to tables.

Spark may replay a batch after a restart. Writes are idempotent, so every input row takes effect
exactly once: tables skip batches they have already loaded, and side outputs overwrite them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodwire.functions.times import floor_time
from moodwire.operators.emotion import merge_summaries
from moodwire.operators.ranking import earliest
from moodwire.sources.tables import create_local_dataframe
from moodwire.storage.files import HadoopPath
from moodwire.storage.keyed_table import KeyedTable, Transform
from moodwire.storage.outputs import QUARANTINE, overwrite_table, overwrite_partition
from moodwire.storage.scratch import cached
from moodwire.storage.spans import LoadRange

BATCH_INTERVAL = timedelta(seconds=10)
CHECKPOINT_SUBDIR = "checkpoint"


@dataclass(frozen=True)
class StreamingQueryGroup:
    """Streaming queries that form one job and are all stopped if any of them fails."""

    queries: Sequence[StreamingQuery]

    def awaitTermination(self) -> None:
        """Block until all queries have terminated, like ``StreamingQuery.awaitTermination``."""
        try:
            while not all([query.awaitTermination(0.1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


def batch_start() -> Column:
    """Return a status's arrival batch start, derived from the row so replays are deterministic."""
    return floor_time("received_at", BATCH_INTERVAL).alias("batch_start")


def start(
    writer: DataStreamWriter,
    output: str,
    live: bool,
    checkpoint_subdir: str = CHECKPOINT_SUBDIR,
) -> StreamingQuery:
    """Start a query with a ten-second trigger if ``live``, otherwise an ``availableNow`` trigger.

    The checkpoint is stored in the output directory, so the two are kept or deleted together.
    """
    if live:
        writer = writer.trigger(processingTime=f"{BATCH_INTERVAL.seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", f"{output}/{checkpoint_subdir}").start()


def start_overwrite_stream(
    totals_df: DataFrame, output: str, table: str, live: bool
) -> StreamingQuery:
    """Overwrite a small table with the complete result of a streaming aggregation every batch."""

    def overwrite_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize the batch first so the previous totals stay readable while it is computed.
        with cached(batch_df):
            batch_df.count()
            overwrite_table(batch_df.coalesce(1), output, table)

    return start(
        totals_df.writeStream.outputMode("complete").foreachBatch(overwrite_batch),
        output,
        live,
    )


def start_append_stream(
    stream_df: DataFrame, transform: Transform, output: str, table: str, live: bool
) -> StreamingQuery:
    """Write each transformed micro-batch to its own ``batch_id`` partition of a table."""
    if (
        _is_new_checkpoint(stream_df, output)
        and HadoopPath(stream_df.sparkSession, f"{output}/{table}").exists()
    ):
        raise _checkpoint_mismatch_error(output)

    def load_batch(batch_df: DataFrame, load_range: LoadRange) -> None:
        write_batch_partition(transform(batch_df), output, table, load_range)

    return start_batch_loads(stream_df, load_batch, [], output, live)


def with_quarantine(
    query: StreamingQuery, rejected_df: DataFrame, output: str, live: bool
) -> StreamingQueryGroup:
    """Group a running query with a new one that appends ``rejected_df`` to ``quarantine``."""
    writer = rejected_df.writeStream.format("parquet").option(
        "path", f"{output}/{QUARANTINE}"
    )
    return StreamingQueryGroup(
        [query, start(writer, output, live, f"{QUARANTINE}_{CHECKPOINT_SUBDIR}")]
    )


def read_stream_output(
    spark: SparkSession, output: str, table: str, schema: str
) -> DataFrame:
    """Read the ``schema`` columns of a stream's Parquet output, empty before the first batch."""
    empty_df = create_local_dataframe(spark, [], schema)
    if not HadoopPath(spark, f"{output}/{table}").exists():
        return empty_df
    return (
        spark.read.schema(schema).parquet(f"{output}/{table}").select(*empty_df.columns)
    )


def start_batch_loads(
    stream_df: DataFrame,
    load_batch: Callable[[DataFrame, LoadRange], None],
    tables: Sequence[KeyedTable],
    output: str,
    live: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query via :func:`start` that loads each micro-batch into tables with ``load_batch``.

    The tables and the checkpoint must have been created together. A new checkpoint would reset the
    batch ids, making existing tables skip new input; new tables would be missing earlier input.
    """
    if _is_new_checkpoint(stream_df, output) and any(
        table.loaded_until() for table in tables
    ):
        raise _checkpoint_mismatch_error(output)

    def validate_and_load(batch_df: DataFrame, batch_id: int) -> None:
        if any(
            table.loaded_until() not in (batch_id, batch_id + 1) for table in tables
        ):
            raise _checkpoint_mismatch_error(output)
        load_batch(batch_df, LoadRange.of_batch(batch_id))

    return start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(validate_and_load),
        output,
        live,
    )


def write_batch_partition(
    df: DataFrame, output: str, table: str, load_range: LoadRange
) -> None:
    """Overwrite a batch's partition in a plain Parquet table partitioned by ``batch_id``."""
    overwrite_partition(df, output, table, "batch_id", load_range.start)


def upsert_sums(
    table: KeyedTable,
    load_range: LoadRange,
    sums_df: DataFrame,
    add_derived: Transform = lambda df: df,
) -> None:
    """Add a batch's per-key sums to a table. ``add_derived`` adds columns computed from them."""
    table.merge(
        load_range,
        add_derived(sums_df),
        lambda df: add_derived(
            merge_summaries(df.select(*sums_df.columns), table.keys)
        ),
    )


def find_first_seen_rows(table: KeyedTable, df: DataFrame, time_col: str) -> DataFrame:
    """Return the earliest row per key if the key is new or the row predates the stored one.

    The ``superseded`` struct holds the stored row being replaced, or null for a new key.
    """
    existing_df = table.matching(df).select(
        *table.keys, F.struct("*").alias("superseded")
    )
    return (
        earliest(df, table.keys, time_col)
        .join(existing_df, table.keys, "left")
        .filter(
            F.col("superseded").isNull()
            | (F.col(time_col) < F.col("superseded")[time_col])
        )
    )


def _is_new_checkpoint(stream_df: DataFrame, output: str) -> bool:
    return not HadoopPath(
        stream_df.sparkSession, f"{output}/{CHECKPOINT_SUBDIR}"
    ).exists()


def _checkpoint_mismatch_error(output: str) -> RuntimeError:
    return RuntimeError(
        f"the tables and the checkpoint in {output} do not belong together"
    )
