"""Test that iterative jobs recover when executors lose shuffle output and cached blocks."""

from __future__ import annotations

import pytest

from moodwire.models.word_scores import lexicon_propagation
from moodwire.models.word_scores_sql import LEXICON_PROPAGATION
from moodwire.plans.conversations import reply_thread_emotion
from moodwire.plans.conversations_sql import REPLY_THREAD_EMOTION
from moodwire.plans.hashtags import hashtag_communities
from moodwire.plans.hashtags_sql import HASHTAG_COMMUNITIES
from tests.compare import assert_matches_sql


@pytest.fixture
def losses(spark, monkeypatch) -> list:
    """Drop all shuffle output and cached blocks after each checkpoint, recording each loss."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    checkpoints = []
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()

    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            spark_env.blockManager().removeRdd(rdd_id)
        checkpoints.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_simulate_executor_loss)
    return checkpoints


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (lexicon_propagation, LEXICON_PROPAGATION),
        (reply_thread_emotion, REPLY_THREAD_EMOTION),
        (hashtag_communities, HASHTAG_COMMUNITIES),
    ],
    ids=["propagation", "threads", "themes"],
)
def test_recovers_from_executor_loss_after_each_checkpoint(
    spark, awkward_dir, losses, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
    assert len(losses) >= 5
