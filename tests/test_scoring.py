"""Test tokenization, lexicon loading and sentiment scoring."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodwire.functions.measures import emotion_label
from moodwire.functions.text import words
from moodwire.operators.emotion import merge_summaries, aggregate_emotion, with_means
from moodwire.operators.phrases import score_phrases
from moodwire.operators.scoring import Lexicon, score_matched
from moodwire.plans.word_lists import write_word_lists
from moodwire.sources.tables import Tables, read_table_stream
from moodwire.sources.word_lists import MalformedWordListError, read_word_list
from moodwire.streaming.batches import start
from tests import brute_force
from tests.builders import SCORES, entries, make_df, write_landing_file, status
from tests.compare import assert_same_rows

# Each example is (text, words, sentiment, passion, n_hits).
EXAMPLES = [
    ("Good, GOOD bad!", ["good", "good", "bad"], 3, 9, 3),
    ("good bad", ["good", "bad"], 0, 6, 2),
    ("nothing here", ["nothing", "here"], 0, 0, 0),
    ("meh", ["meh"], 0, 0, 1),
    ("#love the gain", ["love", "the", "gain"], 5, 5, 2),
    ("isn't good", ["isn", "t", "good"], 3, 3, 1),
    ("café good_day loss", ["caf", "good_day", "loss"], -2, 2, 1),
    ("İgood", ["i", "good"], 3, 3, 1),
    ("", [], 0, 0, 0),
    (None, [], 0, 0, 0),
]

pieces = st.sampled_from([*SCORES, "GOOD", " ", ",", "_", "é", "\n"]) | st.text(
    max_size=3
)
text_batches = st.lists(
    st.lists(pieces, max_size=12).map("".join), min_size=20, max_size=40
)


@pytest.fixture
def texts(spark):
    return make_df(spark, "text string", [example[:1] for example in EXAMPLES])


@pytest.mark.parametrize("limits", [None, "as_if_large"])
def test_tokenizes_and_scores_text(spark, request, texts, limits):
    if limits:
        request.getfixturevalue(limits)
    lexicon = Lexicon.last_wins(make_df(spark, "lexicon", entries()))
    assert_same_rows(lexicon.score(texts.withColumn("words", words("text"))), EXAMPLES)


@settings(max_examples=10, deadline=None, database=None)
@given(text_batches)
def test_scores_match_python_reference_for_arbitrary_text(spark, lexicon, samples):
    expected = []
    for text in samples:
        scores = [SCORES[word] for word in brute_force.words(text) if word in SCORES]
        expected.append((text, sum(scores), sum(map(abs, scores)), len(scores)))
    assert_same_rows(
        lexicon.score(make_df(spark, "text string", list(zip(samples)))), expected
    )


def test_duplicate_lexicon_entries_are_summed_or_overridden(spark):
    lexicon_df = make_df(
        spark, "lexicon", entries(("good", 1), ("Happy", 3), ("not good", -2))[::-1]
    )
    post_df = make_df(spark, "text string", [("Happy not good",)])
    assert Lexicon.summed(lexicon_df).score(post_df).first().sentiment == 4
    assert Lexicon.last_wins(lexicon_df).score(post_df).first().sentiment == 1


def test_sums_do_not_overflow_and_long_word_matches(spark):
    word = "x" * 600
    lexicon = Lexicon.summed(make_df(spark, "lexicon", entries((word, -(2**31)))))
    scored_df = lexicon.score(make_df(spark, "text string", [(f"{word} {word}",)]))
    assert_same_rows(scored_df.drop("text"), [(-(2**32), 2**32, 2)])


@pytest.mark.parametrize("limits", [None, "as_if_large"])
def test_scores_stream_with_large_lexicon_and_long_word(
    spark, request, tmp_path, output, limits
):
    if limits:
        request.getfixturevalue(limits)
    lexicon_rows = entries(("x" * 600, -1), *((f"w{n}", n) for n in range(100_000)))
    texts = [f"w99999 good {'x' * 600}", "w1 w1", "w1 w1", None]
    write_landing_file(tmp_path / "in", "statuses", [status(1, text) for text in texts])
    stream_df = read_table_stream(spark, "statuses", str(tmp_path / "in"))
    scored_df = Lexicon.last_wins(make_df(spark, "lexicon", lexicon_rows)).score(
        stream_df
    )
    start(
        scored_df.writeStream.option("path", f"{output}/scored"), output, False
    ).awaitTermination()
    output_df = spark.read.parquet(f"{output}/scored")
    assert_same_rows(
        output_df["text", "sentiment"], list(zip(texts, [100_001, 2, 2, 0]))
    )


def test_score_matched_sums_by_id_and_keeps_net_zero_matches(spark, lexicon):
    rows = [
        ("x", "good"),
        ("x", "loss"),
        ("x", "none"),
        ("y", "good bad"),
        ("z", "none"),
    ]
    scored_df = score_matched(
        make_df(spark, "id string, text string", rows), lexicon, ["id"]
    )
    assert_same_rows(
        scored_df["id", "sentiment"], [("x", 1), ("x", 1), ("x", 1), ("y", 0)]
    )


def test_merged_partial_aggregates_equal_global_aggregate(texts, lexicon):
    partials_df = aggregate_emotion(lexicon.score(texts), ["n_hits"]).drop("n_hits")
    assert_same_rows(
        with_means(merge_summaries(partials_df, [])), [(10, 12, 28, 1.2, 2.8)]
    )
    assert_same_rows(
        with_means(merge_summaries(partials_df.limit(0), [])), [(0, 0, 0, None, None)]
    )


@pytest.mark.parametrize(
    ("sums", "label"),
    [
        ((8, -1, 25), "Emotion(count=8, passionScore=3.1250, sentimentScore=-0.1250)"),
        (
            (20000, -1, 3),
            "Emotion(count=20000, passionScore=0.0002, sentimentScore=-0.0001)",
        ),
        (
            (20001, -1, 0),
            "Emotion(count=20001, passionScore=0.0000, sentimentScore=0.0000)",
        ),
    ],
)
def test_emotion_label_rounds_half_away_from_zero_without_negative_zero(
    spark, sums, label
):
    assert spark.range(1).select(emotion_label(*map(F.lit, sums))).first()[0] == label


def test_phrase_scoring_uses_longest_non_overlapping_matches(spark):
    lexicon_rows = entries(
        ("not good", -2), ("Not-Good", -1), ("good gain", 9), ("not good enough", -4)
    )
    expected = [
        ("not... GOOD gain", 1, 2, 1),
        ("not good enough good", -1, 2, 1),
        ("good gain not", 9, 1, 1),
        (None, 0, 0, 0),
    ]
    df = make_df(spark, "text string", [row[:1] for row in expected])
    assert_same_rows(
        score_phrases(df, make_df(spark, "lexicon", lexicon_rows), "text"), expected
    )


def test_read_word_list_includes_line_numbers(spark, tmp_path):
    path = tmp_path / "words.txt"
    path.write_bytes(b"fine\t+2\tnote\r\nhuge\t9\n")
    assert_same_rows(read_word_list(spark, str(path)), [(1, "fine", 2), (2, "huge", 9)])


@pytest.mark.parametrize("line", ["oops", "oops\t1.5", "oops\t 3", ""])
def test_read_word_list_raises_on_malformed_line(spark, tmp_path, line):
    path = tmp_path / "words.txt"
    path.write_text(f"good\t3\n{line}\n")
    with pytest.raises(MalformedWordListError, match=r"bad lines: \[2\]"):
        read_word_list(spark, str(path))


def test_rejected_uploads_are_reported_with_malformed_lines(spark, awkward_dir, output):
    write_word_lists(Tables(spark, awkward_dir)["lexicon_files"], output)
    expected = [
        ("newline.txt", 1),
        ("blank.txt", 2),
        ("padded.txt", 1),
        ("large.txt", 1),
    ]
    expected += [("mixed.txt", line_no) for line_no in (1, 3, 4, 5)]
    assert_same_rows(spark.read.parquet(f"{output}/refused").drop("line"), expected)
