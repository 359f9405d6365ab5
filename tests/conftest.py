"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from moodwire.operators.scoring import Lexicon
from moodwire.session import build_session
from moodwire.settings import (
    COMPACTION_BYTES,
    HOT_KEY_ROWS,
    MAX_BROADCAST_BYTES,
    MAX_INLINE_BYTES,
)
from moodwire.sources.tables import SCHEMAS
from moodwire.storage.files import HadoopPath
from tests import awkward
from tests.builders import entries, make_df, write_tables

# Minimal thresholds that force small inputs through the code paths for large tables.
MIN_THRESHOLD_CONF = {
    MAX_BROADCAST_BYTES.name: 0,
    MAX_INLINE_BYTES.name: 0,
    HOT_KEY_ROWS.name: 2,
    COMPACTION_BYTES.name: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # With tiny tables, codegen and rendering query plans dominate the runtime.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("moodwire-tests", "local[*]", settings)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of generated tables with realistic data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the generated tables in sf0.01",
            2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of tables with a few handwritten edge-case rows each."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="session")
def lexicon(spark: SparkSession) -> Lexicon:
    """Return the small test lexicon, which has no duplicate words."""
    return Lexicon.last_wins(make_df(spark, "lexicon", entries()))


@pytest.fixture
def output(tmp_path) -> str:
    """Return a temporary path for a job's output directory."""
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict], None]) -> None:
    """Apply the minimal size thresholds for the duration of one test."""
    configure(MIN_THRESHOLD_CONF)


@pytest.fixture(scope="module")
def spark_as_if_large(spark: SparkSession) -> SparkSession:
    """Return a second session with the minimal size thresholds, to run alongside ``spark``."""
    session = spark.newSession()
    for name, value in MIN_THRESHOLD_CONF.items():
        session.conf.set(name, str(value))
    return session


@pytest.fixture(scope="module")
def fail_commit() -> Iterator[Callable[[str, int], None]]:
    """Yield a function that injects a commit failure into an output directory.

    The n-th subsequent table update in that directory fails after its data is written.
    """
    original_create_text = HadoopPath.create_text
    original_parquet = DataFrameWriter.parquet
    updates_until_failure = {}

    def maybe_fail(path: str) -> None:
        for output_dir in set(map(str, Path(path).parents)) & set(
            updates_until_failure
        ):
            updates_until_failure[output_dir] -= 1
            if updates_until_failure[output_dir] == 0:
                raise OSError("stopped before the commit")

    def patched_create_text(directory: HadoopPath, name: str, text: str) -> None:
        maybe_fail(directory.path)
        original_create_text(directory, name, text)

    def patched_parquet(writer: DataFrameWriter, path: str) -> None:
        original_parquet(writer, path)
        if Path(path).parent.name != "data":
            maybe_fail(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopPath, "create_text", patched_create_text)
        patch.setattr(DataFrameWriter, "parquet", patched_parquet)
        yield updates_until_failure.__setitem__
