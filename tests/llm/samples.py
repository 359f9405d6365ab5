"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "ti",
    "vo",
    "ze",
    "pu",
    "da",
    "fi",
    "go",
    "hy",
]
VOCABULARY = [a + b + c for c in ["", *SYLLABLES] for b in SYLLABLES for a in SYLLABLES]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row lane head kept score group spans root payload key pool part digest size a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(
        random.Random(seed).choices(VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with out-of-vocabulary tokens."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


LONG_TEXT = generate_text(10_001, 400_000)
SHARED_TEXT = generate_text(10_002, 40)
EDGE_CASE_ROWS = [
    (None, SHARED_TEXT),
    (None, None),
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "Ünï 🙂"),
    (5, SHARED_TEXT),
    (5, SHARED_TEXT),
    (6, SHARED_TEXT.upper()),
    (7, LONG_TEXT),
    (8, "x" * 100_000),
    (-(2**63), "lowest id"),
    (2**63 - 1, SHARED_TEXT),
]
NON_NULL_ID_ROWS = [row for row in EDGE_CASE_ROWS if row[0] is not None]


def documents(spark: SparkSession, rows: list, schema: str = DOCS_SCHEMA) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that must not affect any operator."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return make_df(spark, schema, rows).repartition(3).withColumns(extra_columns)


def assign_shuffled_ids(texts: list) -> list[tuple]:
    """Pair each text with a unique random ID that is independent of its position in the list."""
    return list(zip(random.Random(0).sample(range(10 * len(texts)), len(texts)), texts))
