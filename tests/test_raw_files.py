"""Test reading directories of raw files, using synthetic feeds."""

from __future__ import annotations

from moodwire.sources.raw_files import read_feed_files
from tests.compare import assert_same_rows


def test_small_feed_files_are_packed_into_one_partition_per_core(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.openCostInBytes": "4m"})
    n_cores = spark.sparkContext.defaultParallelism
    expected = [("ACME", str(n)) for n in range(100 * n_cores)]
    (tmp_path / "ACME").mkdir()
    for company, feed_id in expected:
        (tmp_path / company / f"{feed_id}.xml").write_text("<rss/>")

    feeds_df = read_feed_files(spark, str(tmp_path))
    assert feeds_df.rdd.getNumPartitions() == n_cores
    assert_same_rows(feeds_df["company", "feed_id"], expected)
