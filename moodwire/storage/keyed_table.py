"""Parquet tables with atomic, exactly-once incremental loads.

Overwriting Parquet in place is not atomic, nor is it idempotent for running totals. Each load
therefore writes new data files, then a small commit file listing the table's current files and the
input ranges loaded so far. Readers see the previous snapshot until that commit exists. Only files
containing changed rows are rewritten, and no files are deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodwire.operators.columns import get_column_bounds
from moodwire.operators.joins import lookup_join
from moodwire.settings import COMPACTION_BYTES, PARQUET_TIMESTAMP_MICROS
from moodwire.storage.files import HadoopPath
from moodwire.storage.scratch import cached, checkpoint
from moodwire.storage.spans import LoadRange, merge_ranges

MAX_SMALL_FILES = 16

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema and non-null key columns, and whether the key is unique.

    Rewritten files are sorted by key, so if the first key is a timestamp or an increasing id, old
    files are eventually neither rewritten nor read. If a different time column determines when rows
    stop changing, set it as ``cluster_by``; all files are then sorted by it, including the first load.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    unique: bool = True
    cluster_by: str | None = None

    def open(self, spark: SparkSession, output: str) -> KeyedTable:
        """Open the table in a job's output directory at its latest commit; empty if it has none."""
        return KeyedTable(spark, f"{output}/{self.name}", self)

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the current snapshot of the table in a job's output directory."""
        return self.open(spark, output).read()


class KeyedTable:
    """A versioned Parquet table. Any write for an already loaded range is a no-op."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.keys = list(spec.keys)
        self._spark = spark
        self._folder = folder
        self._spec = spec
        self._schema = StructType.fromDDL(spec.schema)
        self._commits = HadoopPath(spark, f"{folder}/commits")
        self._version = 0
        self._files: dict[str, int] = {}
        self._loaded: list[LoadRange] = []
        if latest_commit := self._commits.last_name("*.json"):
            commit = json.loads(self._commits.read_text(latest_commit))
            self._version = commit["version"]
            self._files = commit["files"]
            self._loaded = [LoadRange(*bounds) for bounds in commit["loaded"]]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later loads do not affect the returned DataFrame."""
        return self._read(list(self._files))

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``rows``."""
        return self._with_keys_of(rows, self.read()) if self._files else self.read()

    def loaded_until(self) -> int:
        """Return the end of the last loaded range, or 0 if there is none."""
        return self._loaded[-1].end if self._loaded else 0

    def missing(self, span: LoadRange) -> list[LoadRange]:
        """Return the subranges of ``span`` that have not been loaded yet."""
        return span.without(self._loaded)

    def merge(
        self,
        span: LoadRange,
        changes_df: DataFrame,
        combine: Transform,
        affected: Transform | None = None,
    ) -> None:
        """Upsert ``changes_df``, which must be valid to write without further processing.

        ``combine`` merges the changes with existing rows. It receives the union of both, including
        unrelated existing rows that it must pass through unchanged. By default the rows to merge
        are matched on the keys of the changes; pass ``affected`` to select them differently.
        """
        if not self.missing(span):
            return
        if not self._files and not self._spec.cluster_by:
            self._commit(span, changes_df, replaced=[])
            return
        with cached(changes_df):
            replaced = self._files_to_rewrite(
                affected or partial(self._with_keys_of, changes_df)
            )
            union_df = self._read(replaced).unionByName(changes_df)
            if not replaced:
                merged_df = self._in_order(changes_df)
            elif self._spec.unique and not self._spec.cluster_by:
                # A single range shuffle handles both grouping by key and ordering the output files.
                merged_df = combine(union_df.repartitionByRange(*self.keys))
                merged_df = merged_df.sortWithinPartitions(self.keys)
            else:
                merged_df = self._in_order(combine(union_df))
            self._commit(span, merged_df, replaced)

    def replace_where(
        self, span: LoadRange | None, condition: Column, rows: DataFrame
    ) -> None:
        """Delete the existing rows that match ``condition`` and insert ``rows``.

        If ``span`` is None, no range is recorded as loaded, so the change must be idempotent.
        """
        if span is None or self.missing(span):
            replaced = self._files_to_rewrite(
                lambda existing_df: existing_df.filter(condition)
            )
            if replaced:
                retained_df = self._read(replaced).filter(
                    ~F.coalesce(condition, F.lit(False))
                )
                rows = self._in_order(retained_df.unionByName(rows))
            self._commit(span, rows, replaced)

    def obsolete_files(self) -> list[str]:
        """List the files the current snapshot does not need, for a retention job to expire.

        Excludes files from a load that may still be in progress.
        """
        next_load_prefix = f"data/{_format_version(self._version + 1)}"
        finished_dirs = [
            load_dir
            for load_dir in self._sizes_in("data")
            if load_dir < next_load_prefix
        ]
        data_files = [
            n
            for load_dir in finished_dirs
            for n in self._sizes_in(load_dir)
            if n not in self._files
        ]
        latest_commit_prefix = f"commits/{_format_version(self._version)}"
        commit_files = [
            name for name in self._sizes_in("commits") if name < latest_commit_prefix
        ]
        return sorted(f"{self._folder}/{name}" for name in data_files + commit_files)

    def _read(self, file_names: list[str]) -> DataFrame:
        if not file_names:
            return self._spark.createDataFrame([], self._schema).limit(0)
        paths = [f"{self._folder}/{name}" for name in file_names]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _with_keys_of(self, rows: DataFrame, existing_df: DataFrame) -> DataFrame:
        # The range filter enables Parquet data skipping, and small loads avoid shuffling the table.
        keys_df = checkpoint(rows.select(self.keys).distinct())
        in_range = F.col(self.keys[0]).between(
            *get_column_bounds(keys_df, self.keys[0])
        )
        return lookup_join(
            existing_df.filter(in_range), keys_df, self.keys, "left_semi"
        )

    def _files_to_rewrite(self, affected: Transform) -> list[str]:
        """Return the files with affected rows, or all files if a full rewrite is cheaper than a lookup."""
        if sum(self._files.values()) <= COMPACTION_BYTES.of(self._spark):
            return list(self._files)
        relative_path = F.substring_index("_metadata.file_path", "/", -3)
        affected_files_df = (
            affected(self.read().withColumn("_file", relative_path))
            .select("_file")
            .distinct()
        )
        return sorted(
            {row["_file"] for row in affected_files_df.collect()}.union(
                self._piled_up_files()
            )
        )

    def _piled_up_files(self) -> list[str]:
        """Return the smallest files to compact if more than ``MAX_SMALL_FILES`` fit the size limit."""
        max_bytes = COMPACTION_BYTES.of(self._spark)
        files_by_size = sorted(self._files, key=self._files.get)
        cumulative_sizes = accumulate(self._files[name] for name in files_by_size)
        small_files = [
            name
            for name, size in zip(files_by_size, cumulative_sizes)
            if size <= max_bytes
        ]
        return small_files if len(small_files) > MAX_SMALL_FILES else []

    def _in_order(self, rows: DataFrame) -> DataFrame:
        sort_columns = [self._spec.cluster_by] if self._spec.cluster_by else self.keys
        # Salt with the partition id so that a skewed key can be split across several files.
        salted_df = rows.withColumn("_part", F.spark_partition_id())
        partitioned_df = salted_df.repartitionByRange(*sort_columns, "_part").drop(
            "_part"
        )
        return partitioned_df.sortWithinPartitions(sort_columns)

    def _commit(
        self, span: LoadRange | None, rows: DataFrame, replaced: list[str]
    ) -> None:
        PARQUET_TIMESTAMP_MICROS.apply_to(rows.sparkSession)
        version = self._version + 1
        load_dir = f"data/{_format_version(version)}-{uuid.uuid4().hex}"
        rows.to(self._schema).write.parquet(f"{self._folder}/{load_dir}")
        retained_files = self._files.keys() - replaced
        files = {
            name: self._files[name] for name in sorted(retained_files)
        } | self._sizes_in(load_dir)
        loaded_ranges = merge_ranges([*self._loaded, span]) if span else self._loaded
        commit = {"version": version, "loaded": loaded_ranges, "files": files}
        self._commits.create_text(
            f"{_format_version(version)}.json", json.dumps(commit)
        )
        self._version, self._files, self._loaded = version, files, loaded_ranges

    def _sizes_in(self, subdir: str) -> dict[str, int]:
        sizes = HadoopPath(self._spark, f"{self._folder}/{subdir}").sizes()
        return {f"{subdir}/{name}": size for name, size in sizes.items()}


def _format_version(version: int) -> str:
    """Zero-pad a version so that lexicographic order matches numeric order."""
    return f"{version:010d}"
