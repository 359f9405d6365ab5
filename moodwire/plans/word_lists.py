"""Lexicon (word list) ingestion and quality reports for lexicon maintainers."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.functions.measures import POLARITIES, or_zero, polarity, total
from moodwire.functions.text import is_word, words
from moodwire.operators import posts
from moodwire.operators.joins import lookup_join
from moodwire.operators.scoring import (
    Lexicon,
    explode_words,
    has_hit,
    deduplicate_entries,
)
from moodwire.sources.tables import Tables
from moodwire.sources.word_lists import (
    parse_valid_entries,
    filter_valid_files,
    find_malformed_lines,
)
from moodwire.storage.outputs import overwrite_table
from moodwire.storage.scratch import checkpoint_with_metrics, new_scratch_dir

# Expected score range. It is not enforced at load time.
LOWEST_SCORE, HIGHEST_SCORE = -5, 5
MIN_CANDIDATE_POSTS = 5


def write_word_lists(files: DataFrame, output: str) -> DataFrame:
    """Write entries from valid files to ``word_lists`` and malformed lines to ``refused``."""
    overwrite_table(find_malformed_lines(files), output, "refused")
    return overwrite_table(parse_valid_entries(files), output, "word_lists")


def audit_lexicon(
    entries: DataFrame, statuses: DataFrame, news: DataFrame
) -> DataFrame:
    """Flag unmatchable, superseded and out-of-range entries, and count each entry's uses."""
    texts = statuses.select("text", F.lit(True).alias("in_post")).unionByName(
        news.select(F.col("description").alias("text"), F.lit(False).alias("in_post"))
    )
    last_lines = deduplicate_entries(entries).select(
        "word", F.col("line_no").alias("last_line_no")
    )
    usage_counts = (
        lookup_join(
            explode_words(texts, ["in_post"]), last_lines, ["word"], "left_semi"
        )
        .groupBy("word")
        .agg(
            F.count_if("in_post").alias("posts"),
            F.count_if(~F.col("in_post")).alias("news"),
        )
    )
    return (
        lookup_join(entries, last_lines, ["word"])
        .join(usage_counts, "word", "left")
        .select(
            "line_no",
            "word",
            "score",
            is_word(F.col("word")).alias("matchable"),
            (F.col("line_no") < F.col("last_line_no")).alias("superseded"),
            F.col("score").between(LOWEST_SCORE, HIGHEST_SCORE).alias("in_range"),
            or_zero("posts").alias("n_post_uses"),
            or_zero("news").alias("n_news_uses"),
        )
    )


def compute_coverage_by_language(statuses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the lexicon's coverage of posts and words, per author language."""
    tokenized = lexicon.split_words(
        posts.select_post_texts(statuses, posts.author_lang()), words("text")
    )
    exploded = tokenized.select(
        "*", F.posexplode_outer("unlisted").alias("position", "word")
    )
    # A post has one row per out-of-vocabulary word, so take post-level counts from its first row.
    is_first_row = or_zero("position") == 0
    return (
        exploded.groupBy("lang")
        .agg(
            F.count_if(is_first_row).alias("n_posts"),
            F.count_if(is_first_row & has_hit()).alias("n_covered"),
            total(F.when(is_first_row, F.col("n_words"))).alias("n_words"),
            total(F.when(is_first_row, F.col("n_hits"))).alias("n_known"),
            F.count_distinct("word").alias("n_distinct_unknown"),
        )
        .withColumn("coverage", F.try_divide("n_known", "n_words"))
    )


def candidates(
    statuses: DataFrame, lexicon: Lexicon, min_posts: int = MIN_CANDIDATE_POSTS
) -> DataFrame:
    """Return out-of-vocabulary words with ``lean``, their positive-to-negative likelihood ratio."""
    texts = posts.keep_first_versions(posts.select_post_versions(statuses)).select(
        "text"
    )
    # Append a null sentinel word to every post, so that the null group holds the overall counts.
    word_or_sentinel = F.explode(F.array_append("unlisted", F.lit(None).cast("string")))
    is_overall = F.col("word").isNull()
    word_counts, overall_counts = checkpoint_with_metrics(
        lexicon.split_words(texts, words("text"))
        .select("sentiment", word_or_sentinel.alias("word"))
        .groupBy("word")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(F.col("sentiment") > 0).alias("n_positive"),
            F.count_if(F.col("sentiment") < 0).alias("n_negative"),
        )
        .filter(F.col("n_posts") >= min_posts),
        n_positive=total(F.when(is_overall, F.col("n_positive"))),
        n_negative=total(F.when(is_overall, F.col("n_negative"))),
    )

    def smoothed_share(count_col: str) -> Column:
        return (F.col(count_col) + 1) / (overall_counts[count_col] + 2)

    likelihood_ratio = smoothed_share("n_positive") / smoothed_share("n_negative")
    return word_counts.filter(~is_overall).withColumn("lean", likelihood_ratio)


def compute_confusion_matrix(labeled: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count all nine (actual, predicted) polarity pairs, with their share of the actual class."""
    examples = lexicon.score(labeled.filter(F.col("polarity").isin(*POLARITIES)))

    def build_cell(actual: str, predicted: str) -> Column:
        has_label = F.col("polarity") == actual
        n_posts = F.count_if(has_label & (polarity(F.col("sentiment")) == predicted))
        return F.struct(
            F.lit(actual).alias("polarity"),
            F.lit(predicted).alias("predicted"),
            n_posts.alias("n_posts"),
            F.try_divide(n_posts, F.count_if(has_label)).alias("share"),
        )

    cells = F.array(*(build_cell(*pair) for pair in product(POLARITIES, repeat=2)))
    return examples.agg(cells.alias("cells")).select(F.inline("cells"))


def compare_revisions(
    news: DataFrame, current_lexicon: Lexicon, files: DataFrame
) -> DataFrame:
    """Report how each valid uploaded lexicon would change each company's news scores.

    A record with no match in a revised lexicon scores 0. Each company therefore starts from a
    baseline in which all new scores are 0, and only matching records contribute corrections.
    """
    revised_entries = (
        parse_valid_entries(files)
        .groupBy("file_name", "word")
        .agg(F.max_by("score", "line_no").alias("score"))
    )
    scored = current_lexicon.score(news, "description").withColumnRenamed(
        "sentiment", "old"
    )
    old_score, new_score = F.col("old"), F.col("new")
    occurrences = explode_words(scored, ["company", "news_id", "old"], "description")
    corrections = (
        lookup_join(occurrences, revised_entries, ["word"])
        .groupBy("file_name", "company", "news_id", "old")
        .agg(F.sum("score").alias("new"))
        .groupBy("file_name", "company")
        .agg(
            (F.count_if(new_score != old_score) - F.count_if(old_score != 0)).alias(
                "correction"
            ),
            F.count_if(F.signum(old_score) * F.signum(new_score) < 0).alias(
                "n_flipped"
            ),
            F.sum(new_score).alias("new_total"),
        )
    )
    file_names = filter_valid_files(files).agg(F.collect_list("file_name")).scalar()
    zero_baseline = (
        scored.groupBy("company")
        .agg(
            F.count("*").alias("n_news"),
            F.count_if(old_score != 0).alias("n_changed"),
            F.sum(old_score).alias("old_total"),
        )
        .withColumn("file_names", file_names)
        .withColumn("file_name", F.explode("file_names"))
    )
    return zero_baseline.join(corrections, ["file_name", "company"], "left").select(
        "file_name",
        "company",
        "n_news",
        (F.col("n_changed") + or_zero("correction")).alias("n_changed"),
        or_zero("n_flipped").alias("n_flipped"),
        "old_total",
        or_zero("new_total").alias("new_total"),
    )


def lexicon_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded lexicon files that have no malformed lines into a typed table."""
    files = Tables(spark, data_dir)["lexicon_files"]
    return write_word_lists(files, new_scratch_dir(spark, "word-lists"))


def lexicon_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lexicon into a lookup table, keeping the last score for each word."""
    return deduplicate_entries(Tables(spark, data_dir)["lexicon"])


def lexicon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ineffective or suspect lexicon entries and how often each entry is used."""
    tables = Tables(spark, data_dir)
    return audit_lexicon(tables["lexicon"], tables["statuses"], tables["news_items"])


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lexicon's coverage of the posts, per author language."""
    tables = Tables(spark, data_dir)
    return compute_coverage_by_language(
        tables["statuses"], Lexicon.last_wins(tables["lexicon"])
    )


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate words to add to the lexicon."""
    tables = Tables(spark, data_dir)
    return candidates(tables["statuses"], Lexicon.last_wins(tables["lexicon"]))


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate lexicon scoring against the hand-labeled posts."""
    tables = Tables(spark, data_dir)
    return compute_confusion_matrix(
        tables["labeled_posts"], Lexicon.last_wins(tables["lexicon"])
    )


def lexicon_revision_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how news scores would change if each upload replaced the current lexicon."""
    tables = Tables(spark, data_dir)
    current_lexicon = Lexicon.last_wins(tables["lexicon"])
    return compare_revisions(
        tables["news_items"], current_lexicon, tables["lexicon_files"]
    )
