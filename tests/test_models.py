"""Test models against exact solutions, invariants, or held-out data."""

from __future__ import annotations

import logging
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwire import sql_fragments as sql
from moodwire.models import regression, segments, word_scores, word_vectors
from moodwire.models.naive_bayes import NaiveBayes, cross_validate
from moodwire.models.word_scores_sql import LEXICON_PROPAGATION
from moodwire.plans.company_posts_sql import COMPANY_DAILY_SENTIMENT
from moodwire.settings import BLOCK_WORDS
from moodwire.sources.tables import Tables
from tests import brute_force
from tests.builders import at, make_df, status
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb_query

TARGETS = {"negative": -1, "neutral": 0, "positive": 1}


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_saved_classifier_preserves_parameters_and_invalid_label_count(
    spark, awkward_dir, output, caplog
):
    with caplog.at_level(logging.INFO, "moodwire"):
        trained = NaiveBayes.train(Tables(spark, awkward_dir)["labeled_posts"])
    trained.save(output)
    loaded = NaiveBayes.load(spark, output)

    assert "2 of 9 posts have no usable label" in caplog.text
    assert loaded.n_posts == {"negative": 2, "neutral": 1, "positive": 4, None: 2}
    assert_same_rows(loaded.parameters, trained.parameters)


@pytest.mark.parametrize(
    ("examples", "verdict"),
    [
        ([], (None, None)),
        ([("good", "neutral")], ("neutral", 1.0)),
        ([(None, "positive"), ("", "positive"), ("!", "negative")], ("positive", 0.6)),
        ([("good", "positive"), ("good", "neutral")], ("neutral", 0.5)),
        ([("good", "positive"), ("bad", "negative")], ("positive", 1.0)),
    ],
)
def test_classifies_very_long_post_with_minimal_training_data(spark, examples, verdict):
    labeled_df = make_df(
        spark,
        "labeled_posts",
        [(post_id, *row, 0) for post_id, row in enumerate(examples)],
    )
    post_df = make_df(spark, "text string", [("good unseen " * 5000,)])
    assert_same_rows(
        NaiveBayes.train(labeled_df).classify(post_df).drop("text"), [verdict]
    )


def test_single_fold_cross_validation_has_no_training_data(spark):
    labeled_df = make_df(spark, "labeled_posts", [(1, "good", "positive", 4)])
    assert_same_rows(cross_validate(labeled_df), [(4, 1, 0, 0.0)])


def assert_weights_match_ridge_solution(spark, data_dir: str) -> None:
    examples = run_duckdb_query(
        f"SELECT text, polarity FROM {sql.LABELED_EXAMPLES}", data_dir
    )
    word_counts = [Counter(brute_force.words(text)) for text, _ in examples]
    doc_freq = {
        w: n
        for w, n in Counter(w for post in word_counts for w in post).items()
        if n >= 5
    }
    x = np.array(
        [[post[word] for word in doc_freq] for post in word_counts], dtype=float
    )
    y = np.array([TARGETS[polarity] for _, polarity in examples])
    exact = dict(
        zip(doc_freq, np.linalg.solve(x.T @ x + 10 * np.eye(len(doc_freq)), x.T @ y))
    )
    lexicon_scores = dict(run_duckdb_query(sql.LAST_WINS_LEXICON, data_dir))

    learned_df = word_scores.learned_word_scores(spark, data_dir)
    assert_same_rows(
        learned_df.drop("weight"),
        [(w, n, lexicon_scores.get(w)) for w, n in doc_freq.items()],
    )
    assert dict(learned_df["word", "weight"].collect()) == pytest.approx(
        exact, abs=0.005
    )


def test_learned_weights_match_ridge_solution(spark, data_dir):
    assert_weights_match_ridge_solution(spark, data_dir)


@pytest.mark.usefixtures("as_if_large")
def test_learned_weights_match_ridge_solution_without_vocabulary_broadcast(
    spark, sample_dir
):
    assert_weights_match_ridge_solution(spark, sample_dir)


def test_retweet_odds_match_newtons_method(spark, data_dir):
    examples = run_duckdb_query(
        f"""SELECT retweet_count > 0, 1, ln(1 + author.followers_count), ln(1 + passion),
            sentiment < 0, len({sql.HASHTAGS}) > 0
        FROM {sql.scored(sql.LAST_POSTS)}
        WHERE retweet_count >= 0 AND author.followers_count >= 0""",
        data_dir,
    )
    y = np.array(examples, dtype=float)[:, 0]
    x = np.array(examples, dtype=float)[:, 1:]
    penalty = np.diag([0.0, 1, 1, 1, 1])
    exact = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ exact))
        exact -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ exact
        )

    model = regression.retweet_odds_model(spark, data_dir).collect()
    expected = dict(
        zip(["intercept", "followers", "passion", "negative", "tagged"], exact)
    )
    assert {row.term: row.coefficient for row in model} == pytest.approx(
        expected, abs=1e-3
    )
    assert {row.n_posts for row in model} == {len(examples)}


def test_retweet_odds_require_both_classes_but_allow_constant_features(spark, lexicon):
    statuses = [status(n, retweet_count=n) for n in range(4)]
    assert regression.fit_retweet_odds(
        make_df(spark, "statuses", statuses[1:]), lexicon
    ).isEmpty()
    model = regression.fit_retweet_odds(
        make_df(spark, "statuses", statuses), lexicon
    ).collect()
    assert [row.coefficient for row in model] == pytest.approx(
        [np.log(3), 0, 0, 0, 0], abs=1e-3
    )


def test_forecast_matches_ridge_solution(spark, data_dir):
    daily_rows = run_duckdb_query(COMPANY_DAILY_SENTIMENT, data_dir)
    post_means = {
        (company, day): total / n for company, day, _, _, n, total in daily_rows if n
    }
    news_means = {
        (company, day): total / n for company, day, n, total, _, _ in daily_rows if n
    }
    features = {
        key: np.array([1, post_means[key], news_means[key]])
        for key in post_means.keys() & news_means.keys()
    }
    targets = {
        (company, day - timedelta(1)): mean
        for (company, day), mean in post_means.items()
    }
    train_keys = sorted(features.keys() & targets.keys())
    x = np.array([features[key] for key in train_keys])
    y = np.array([targets[key] for key in train_keys])
    weights = np.linalg.solve(x.T @ x + np.eye(3), x.T @ y)

    expected = [
        (*key, post_means[key], news_means[key], float(features[key] @ weights))
        for key in features
    ]
    assert_same_rows(regression.company_mood_forecast(spark, data_dir), expected)


def test_segments_are_compact_and_assign_authors_to_nearest_centroid(spark, data_dir):
    result_df = segments.author_segments(spark, data_dir)
    profiles_sql = f"""SELECT author_id, count(*), avg((sentiment > 0)::INT), avg((sentiment < 0)::INT)
        FROM {sql.scored(sql.FIRST_POSTS)} GROUP BY author_id HAVING count(*) >= 3"""
    assert_same_rows(
        result_df.drop("segment"), run_duckdb_query(profiles_sql, data_dir)
    )

    rows = np.array(result_df["positive_share", "negative_share", "segment"].collect())
    points = rows[:, :2]
    labels = rows[:, 2].astype(int)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert (
        distances.min(axis=1).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


def test_each_distinct_point_gets_own_segment_when_fewer_than_k(spark, lexicon):
    texts = ["good", "bad", "good"] * 3
    rows = [status(n, text, author_id=n % 3) for n, text in enumerate(texts)]
    result_df = segments.segment_authors(make_df(spark, "statuses", rows), lexicon)
    assert_same_rows(result_df["author_id", "segment"], [(0, 1), (1, 0), (2, 1)])


def test_held_out_lexicon_words_are_recovered_as_same_sign_neighbours(
    spark, sample_dir
):
    tables = Tables(spark, sample_dir)
    is_held_out = F.crc32(F.col("word").cast("binary")) % 2 == 0
    held_out = dict(tables["lexicon"].filter(is_held_out)["word", "score"].collect())
    vectors = word_vectors.train_word_vectors(tables["statuses"].select("text"))
    seed_lexicon_df = tables["lexicon"].filter(~is_held_out)
    neighbours = word_vectors.find_similar_unlisted_words(
        vectors, seed_lexicon_df
    ).collect()

    products = [row.score * held_out.get(row.neighbour, 0) for row in neighbours]
    n_same_sign = sum(p > 0 for p in products)
    n_opposite_sign = sum(p < 0 for p in products)
    assert n_same_sign > 50 and n_same_sign > 3 * n_opposite_sign


def test_each_lexicon_word_has_ranked_out_of_lexicon_neighbours_or_nulls(
    spark, data_dir
):
    lexicon_scores = dict(run_duckdb_query(sql.LAST_WINS_LEXICON, data_dir))
    texts_sql = (
        f"SELECT text FROM {sql.POSTS} UNION ALL SELECT description FROM news_items"
    )
    vocabulary = {
        word
        for (text,) in run_duckdb_query(texts_sql, data_dir)
        for word in brute_force.words(text)
    }
    rows = (
        word_vectors.similar_mood_words(spark, data_dir)
        .orderBy("word", "rank_no")
        .collect()
    )

    ranks = {
        word: range(1, 6) if word in vocabulary else [None] for word in lexicon_scores
    }
    expected = [
        (word, lexicon_scores[word], rank) for word in ranks for rank in ranks[word]
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert not any(row.neighbour in lexicon_scores for row in rows)
    assert rows == sorted(rows, key=lambda row: (row.word, -(row.similarity or 0)))


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.mark.usefixtures("as_if_large")
def test_propagation_step_shuffles_less_than_one_byte_per_token(spark, lexicon):
    rng = random.Random(0)
    vocabulary = ["good", *(f"w{n}" for n in range(99))]
    n_posts, n_words = 5000, 40
    rows = [
        status(n, " ".join(rng.sample(vocabulary, n_words))) for n in range(n_posts)
    ]
    statuses_df = make_df(spark, "statuses", rows)

    def measure_shuffle_bytes(steps: int) -> int:
        bytes_before = get_shuffle_write_bytes(spark)
        assert (
            len(word_scores.propagate_lexicon(statuses_df, lexicon, steps).collect())
            == 99
        )
        return get_shuffle_write_bytes(spark) - bytes_before

    assert 0 < measure_shuffle_bytes(3) - measure_shuffle_bytes(2) < n_posts * n_words


def test_propagated_scores_match_sql_with_small_block_size(
    spark, configure, sample_dir
):
    configure(
        {BLOCK_WORDS.name: 2000, "spark.sql.execution.arrow.maxRecordsPerBatch": 70}
    )
    result_df = word_scores.lexicon_propagation(spark, sample_dir)
    assert_matches_sql(result_df, LEXICON_PROPAGATION, sample_dir)
