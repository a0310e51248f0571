"""DuckDB reference SQL for Gaussian naive Bayes, the only closed-form model. Tests compare the Spark job against it."""

from marketlens.text.sql import PREPARE_TRAINING_SET, TFIDF

FIT_GAUSSIAN_NB = f"""
WITH weights AS MATERIALIZED ({TFIDF}),
dense AS (
    SELECT target, term, coalesce(weight, 0) AS weight
    FROM (SELECT *, unnest((SELECT list(DISTINCT term) FROM weights)) AS term FROM ({PREPARE_TRAINING_SET}))
    LEFT JOIN weights USING (message, target, term)
)
SELECT target, term, count(*) / sum(count(*)) OVER (PARTITION BY term) AS prior, avg(weight) AS mean,
       var_pop(weight) + 1e-9 * (SELECT max(spread) FROM (SELECT var_pop(weight) AS spread FROM dense GROUP BY term))
           AS variance
FROM dense GROUP BY 1, 2
"""
