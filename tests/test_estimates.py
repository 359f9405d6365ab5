"""Test that estimates stay within their error bounds, even when the sketches are saturated."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from moodwire import sql_fragments as sql
from moodwire.plans import estimates
from tests import awkward
from tests.builders import make_arrow_table, status, write_tables
from tests.compare import run_duckdb_query


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write a dataset whose author, word and value cardinalities exceed every sketch's capacity."""
    lookup_tables = {name: awkward.TABLES[name] for name in ("lexicon", "companies")}
    tables_dir = write_tables(tmp_path_factory.mktemp("crowded"), **lookup_tables)
    column_exprs = {
        "author_id": "status_id div 2",
        "created_at": "timestamp_seconds(unix_seconds(created_at) + status_id % 2 * 86400)",
        "author": "named_struct('followers_count', status_id * 7919 % 100003, 'lang', 'es')",
        "text": """concat_ws(' ', 'bolt', if(status_id % 3 = 0, 'bad', 'gain'), status_id,
            concat('w', 100000 div status_id))""",
    }
    template_df = spark.createDataFrame(make_arrow_table("statuses", [status(0)]))
    statuses_df = template_df.withColumn(
        "status_id", F.expr("explode(sequence(1L, 100000L))")
    ).repartition(4)
    statuses_df = statuses_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    statuses_df.write.parquet(f"{tables_dir}/statuses.parquet")
    return tables_dir


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_weekly_audience_estimates_are_within_five_percent(spark, data_dir):
    exact = run_duckdb_query(
        f"""SELECT company, date_trunc('week', {sql.day("created_at")})::DATE, count(*),
            count(DISTINCT author_id)
        FROM {sql.company_mentions("statuses")} GROUP BY ALL""",
        data_dir,
    )
    estimated = estimates.approx_company_audience(spark, data_dir).collect()
    assert {row[:3]: row[3] for row in estimated} == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05
    )


def test_impact_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    impacts = dict(
        run_duckdb_query(
            f"""SELECT {sql.day("created_at")}, list_sort(list(sentiment * author.followers_count))
            FROM {sql.scored(sql.POSTS)} WHERE author.followers_count IS NOT NULL GROUP BY 1""",
            data_dir,
        )
    )
    rows = estimates.approx_impact_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (day, pct) for day in sorted(impacts) for pct in (1, 10, 50, 90, 99)
    ]
    for day, pct, n_posts, impact in rows:
        n_below = bisect_left(impacts[day], impact)
        n_at_or_below = bisect_right(impacts[day], impact)
        assert n_posts == len(impacts[day]) and n_below < n_at_or_below
        assert (
            100 * n_below / n_posts - 0.5 <= pct <= 100 * n_at_or_below / n_posts + 0.5
        )


def test_finds_all_frequent_words_with_count_error_within_a_thousandth_of_total(
    spark, data_dir
):
    exact = run_duckdb_query(
        f"""SELECT polarity, word, count(*), sum(count(*)) OVER (PARTITION BY polarity)
        FROM (SELECT {sql.POLARITY} AS polarity, unnest({sql.words()}) AS word
            FROM {sql.scored(sql.POSTS)} WHERE sentiment <> 0)
        GROUP BY polarity, word""",
        data_dir,
    )
    estimated = {
        row[:2]: row
        for row in estimates.approx_frequent_words(spark, data_dir).collect()
    }
    for polarity, word, n_uses, n_words in exact:
        if row := estimated.pop((polarity, word), None):
            assert row.n_words == n_words
            assert abs(row.n_uses - n_uses) <= n_words / 1000 <= n_uses
        else:
            assert n_uses < n_words / 500
    assert not estimated
