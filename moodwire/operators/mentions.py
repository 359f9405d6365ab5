"""Detect mentions of watched companies in text."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import is_word, words
from moodwire.operators.columns import with_column_computed_once
from moodwire.operators.joins import lookup_join
from moodwire.operators.scoring import Lexicon
from moodwire.operators.word_table import WordLookupTable
from moodwire.storage.scratch import checkpoint

KEYWORDS_PER_BLOCK = 2_000


class WatchList:
    """Watched companies, detected in text by a whole-word match on their ticker or keyword."""

    def __init__(self, companies: DataFrame):
        self.companies = companies
        terms = F.array(F.lower("company"), F.lower("keyword"))
        self._by_term = WordLookupTable(
            companies.select("company", F.explode(terms).alias("word"))
            .filter(is_word(F.col("word")))
            .groupBy("word")
            .agg(F.collect_set("company").alias("value"))
        )

    def tag(self, posts: DataFrame) -> DataFrame:
        """Add each post's tokenized ``words`` and the distinct ``companies`` it mentions."""
        tokenized = with_column_computed_once(posts, "words", words("text"))
        matched = self._by_term.look_up(tokenized, F.col("words"), "_found")
        mentioned_companies = F.array_distinct(F.flatten(F.array_compact("_found")))
        return with_column_computed_once(
            matched, "companies", mentioned_companies
        ).drop("_found")

    def tag_and_score(self, posts: DataFrame, lexicon: Lexicon) -> DataFrame:
        """Like :meth:`tag`, but also add scores. Posts with no mentions skip scoring and get 0."""
        words_to_score = F.when(F.size("companies") > 0, F.col("words")).otherwise(
            F.array()
        )
        return lexicon.score_words(self.tag(posts), words_to_score).drop("words")

    def scored_mentions(self, posts: DataFrame, lexicon: Lexicon) -> DataFrame:
        """Return one scored row per post and mentioned ``company``."""
        return explode_companies(self.tag_and_score(posts, lexicon))

    def only_watched(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``company`` exactly matches a watched company."""
        return lookup_join(
            df, self.companies.select("company"), ["company"], "left_semi"
        )


def explode_companies(tagged_posts: DataFrame) -> DataFrame:
    """Explode ``companies`` into one row per post and ``company``."""
    return tagged_posts.withColumn("company", F.explode("companies")).drop("companies")


def match_company_keywords(
    df: DataFrame, text_cols: Sequence[str], companies: DataFrame
) -> DataFrame:
    """Match rows to each ``company`` whose keyword is a substring of any of ``text_cols``.

    Matching is case-insensitive, and the text columns are dropped from the result. Keywords are
    grouped into blocks, usually just one, and each row is checked against every block.
    """
    keywords = companies.filter(F.col("keyword") != "")
    n_blocks = max(1, math.ceil(keywords.count() / KEYWORDS_PER_BLOCK))
    keyword_blocks = keywords.groupBy(
        F.pmod(F.hash("company"), F.lit(n_blocks)).alias("_block")
    ).agg(
        F.collect_list(F.struct("company", F.lower("keyword").alias("keyword"))).alias(
            "_watched"
        )
    )
    replicated = df.withColumn("_texts", F.array(*map(F.lower, text_cols))).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    matches = F.filter(
        "_watched",
        lambda entry: F.exists("_texts", lambda text: text.contains(entry.keyword)),
    )
    passthrough_cols = [name for name in df.columns if name not in text_cols]
    joined = lookup_join(replicated, checkpoint(keyword_blocks), ["_block"])
    return joined.select(
        F.explode(matches["company"]).alias("company"), *passthrough_cols
    )
