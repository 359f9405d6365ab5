"""DuckDB SQL for naive Bayes training and cross-validation."""

from moodwire.sql_fragments import LABELED_EXAMPLES, words


def model_ctes(training_relation: str) -> str:
    """Build CTEs that compute ``priors`` and ``parameters`` for each ``model`` in a relation."""
    return f"""
    training AS MATERIALIZED {training_relation},
    priors AS (
        SELECT model, polarity,
            ln((count(*) + 1) / sum(count(*) + 1) OVER (PARTITION BY model)) AS log_prior
        FROM training GROUP BY model, polarity),
    uses AS (
        SELECT model, polarity, word, count(*) AS n
        FROM (SELECT model, polarity, unnest({words()}) AS word FROM training) GROUP BY ALL),
    parameters AS (
        SELECT model, polarity, word, coalesce(n, 0) AS n_uses,
            ln((n_uses + 1) / sum(n_uses + 1) OVER (PARTITION BY model, polarity))
                AS log_likelihood,
            log_prior
        FROM priors JOIN (SELECT DISTINCT model, word FROM uses) USING (model)
        LEFT JOIN uses USING (model, polarity, word))"""


def prediction_ctes(test_relation: str) -> str:
    """Build CTEs ending in ``verdicts``, which holds each test row with its prediction."""
    return f"""
    tested AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {test_relation}),
    terms AS (
        SELECT row_no, priors.polarity, log_prior AS term FROM tested JOIN priors USING (model)
        UNION ALL
        SELECT row_no, polarity, log_likelihood
        FROM (SELECT row_no, model, unnest({words()}) AS word FROM tested)
        JOIN parameters USING (model, word)),
    weights AS (
        SELECT row_no, polarity,
            exp(sum(term) - max(sum(term)) OVER (PARTITION BY row_no)) AS weight
        FROM terms GROUP BY row_no, polarity),
    verdicts AS (
        SELECT * FROM tested LEFT JOIN (
            SELECT row_no, min(polarity) FILTER (weight >= 1 - 1e-9) AS predicted,
                1 / sum(weight) AS probability
            FROM weights GROUP BY row_no) USING (row_no))"""


SINGLE_MODEL_CTES = model_ctes(f"(SELECT *, 0 AS model FROM {LABELED_EXAMPLES})")

NAIVE_BAYES_TRAIN = f"WITH {SINGLE_MODEL_CTES} SELECT * EXCLUDE (model) FROM parameters"

CV_TRAINING_EXAMPLES = f"""(
    SELECT * FROM {LABELED_EXAMPLES}
    JOIN (SELECT DISTINCT fold AS model FROM {LABELED_EXAMPLES}) ON model <> fold)"""

NAIVE_BAYES_ACCURACY = f"""
WITH {model_ctes(CV_TRAINING_EXAMPLES)}, {prediction_ctes(f"(SELECT *, fold AS model FROM {LABELED_EXAMPLES})")}
SELECT fold, count(*) AS n_tested, count(*) FILTER (predicted = polarity) AS n_correct,
    n_correct / n_tested AS accuracy
FROM verdicts GROUP BY fold
"""
