"""DuckDB reference queries for the text jobs, with join-based stemming. Tests compare the Spark results to these."""

CLEANING_STAGES = r"""
SELECT review_id, order_id, review_comment_message,
       regexp_replace(review_comment_message, '[\n\r]', ' ', 'g') AS after_line_breaks,
       regexp_replace(after_line_breaks, 'https?://[!$-_a-z]+', ' link ', 'g') AS after_links,
       regexp_replace(after_links, '([0-2][0-9]|3[01])[/.](0[0-9]|1[0-2])[/.]\p{Nd}{2,4}', ' data ', 'g')
           AS after_dates,
       regexp_replace(after_dates, 'R?\$ *\p{Nd}+[,.]\p{Nd}+', ' dinheiro ', 'g') AS after_money,
       regexp_replace(after_money, '[0-9]+', ' numero ', 'g') AS after_numbers,
       regexp_replace(after_numbers, '[nN][ãÃaA][oO]|[ñÑ]| [nN] ', ' negação ', 'g') AS after_negation,
       regexp_replace(after_negation, '[^\p{L}\p{N}_]', ' ', 'g') AS after_symbols,
       rtrim(regexp_replace(after_symbols, ' +', ' ', 'g'), ' ') AS after_spaces
FROM order_reviews
"""

CLEAN_TEXT = (
    f"SELECT review_id, order_id, after_spaces AS cleaned FROM ({CLEANING_STAGES})"
)


def _stemming_step_cte(name: str, source: str, condition: str = "true") -> str:
    """Build a CTE `name` that applies that stemming step to column `source` and adds the result as column `name`."""
    return f"""
{name} AS MATERIALIZED (
    SELECT *, coalesce((
        SELECT arg_min(left({source}, length({source}) - length(entry)) || replacement, rule_no) FROM word_rules
        WHERE kind = '{name}' AND {condition} AND ends_with({source}, entry)
          AND length({source}) - length(entry) >= min_stem AND NOT list_contains(exceptions, {source})
    ), {source}) AS {name}
    FROM {source} AS earlier
)"""


# CTEs that compute the words, stems and terms of each distinct own or competitor message.
TEXT_CTES = f"""
stop AS (SELECT entry FROM word_rules WHERE kind = 'stop'),
messages AS (
    SELECT review_comment_message, NULL AS review_id, NULL AS order_id
    FROM (SELECT review_comment_message FROM order_reviews UNION SELECT comment FROM external_reviews)
    WHERE review_comment_message IS NOT NULL
),
tokens AS MATERIALIZED (
    SELECT * FROM (
        SELECT review_comment_message AS message, unnest(string_split(lower(after_spaces), ' ')) AS word,
               generate_subscripts(string_split(after_spaces, ' '), 1) AS place
        FROM ({CLEANING_STAGES.replace("FROM order_reviews", "FROM messages")})
    ) WHERE word <> '' AND word NOT IN (FROM stop)
),
word AS (SELECT DISTINCT word FROM tokens),
{_stemming_step_cte("plural", "word", "ends_with(word, 's')")},
{_stemming_step_cte("feminine", "plural", "ends_with(plural, 'a')")},
{_stemming_step_cte("augmentative", "feminine")},
{_stemming_step_cte("adverb", "augmentative")},
{_stemming_step_cte("noun", "adverb")},
{_stemming_step_cte("verb", "noun", "noun = adverb")},
{_stemming_step_cte("vowel", "verb", "noun = adverb AND verb = noun")},
texts AS MATERIALIZED (
    SELECT review_comment_message AS message,
           coalesce(list(word ORDER BY place) FILTER (word IS NOT NULL), []) AS words,
           coalesce(list(vowel ORDER BY place) FILTER (vowel <> ''), []) AS stems,
           coalesce(list(vowel ORDER BY place) FILTER (length(vowel) >= 2 AND vowel NOT IN (FROM stop)), []) AS terms
    FROM messages
    LEFT JOIN (tokens JOIN vowel AS stemmed USING (word)) ON message = review_comment_message
    GROUP BY 1
)"""

REMOVE_STOPWORDS = f"""
WITH {TEXT_CTES}
SELECT review_id, order_id, if(words = [], '', array_to_string(words, ' ')) AS words, len(words)::INT AS n_words
FROM order_reviews LEFT JOIN texts ON message = review_comment_message
"""

STEM_CORPUS = f"""
WITH {TEXT_CTES}
SELECT review_id, order_id, if(stems = [], '', array_to_string(stems, ' ')) AS stems
FROM order_reviews LEFT JOIN texts ON message = review_comment_message
"""

PREPARE_TRAINING_SET = """
SELECT DISTINCT review_comment_message AS message, (review_score >= 4)::INT AS target
FROM order_reviews WHERE review_comment_message IS NOT NULL AND review_score BETWEEN 1 AND 5
"""

_VOCABULARY_CTES = f"""{TEXT_CTES},
examples AS ({PREPARE_TRAINING_SET}),
cells AS (
    SELECT message, target, term, count(*)::INT AS n_occurrences
    FROM (SELECT message, target, unnest(terms) AS term FROM examples JOIN texts USING (message)) GROUP BY ALL
),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY term)::INT - 1 AS term_index, n_documents, total AS n_occurrences,
           ln((1 + (SELECT count(*) FROM examples)) / (1 + n_documents)) + 1 AS idf
    FROM (
        SELECT term, count(*) AS n_documents, sum(n_occurrences)::BIGINT AS total FROM cells GROUP BY 1
        HAVING n_documents BETWEEN 7 AND 0.8 * (SELECT count(*) FROM examples)
        ORDER BY total DESC, term LIMIT 300
    )
)"""

BUILD_VOCABULARY = f"WITH {_VOCABULARY_CTES} SELECT * FROM vocabulary"

TFIDF = f"""
WITH {_VOCABULARY_CTES}
SELECT cells.*,
       cells.n_occurrences * idf
           / sqrt(sum((cells.n_occurrences * idf) ** 2) OVER (PARTITION BY message, target)) AS weight
FROM cells JOIN vocabulary USING (term)
"""

EXTERNAL_TERM_MATRIX = f"""
WITH {_VOCABULARY_CTES}
SELECT category, row_index, term, term_index, count(*)::INT AS n_occurrences,
       sum(idf) / sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY category, row_index)) AS weight
FROM (SELECT category, row_index, unnest(terms) AS term FROM external_reviews JOIN texts ON message = comment)
JOIN vocabulary USING (term)
GROUP BY 1, 2, 3, 4
"""

_ALL_REVIEWS = """
SELECT 'own' AS source, review_id, NULL::VARCHAR AS category, review_score::INT AS review_score,
       review_comment_message AS message
FROM order_reviews
UNION ALL SELECT 'external', NULL, category, score, comment FROM external_reviews
"""

_NGRAM_CTES = f"""{TEXT_CTES},
phrases AS (
    SELECT source, review_score, n,
           unnest([array_to_string(terms[start:start + n - 1], ' ') FOR start IN range(1, len(terms) - n + 2)]) AS ngram
    FROM (SELECT *, unnest([1, 2, 3]) AS n FROM ({_ALL_REVIEWS}) JOIN texts USING (message))
)"""

NGRAM_COUNTS = f"""
WITH {_NGRAM_CTES}
SELECT ngram, n, count(*) AS n_occurrences FROM phrases WHERE source = 'own' GROUP BY 1, 2
"""

TOP_NGRAMS_BY_LABEL = f"""
WITH {_NGRAM_CTES}
SELECT source, if(review_score >= 3, 'positive', 'negative') AS sentiment_label, n,
       row_number() OVER (PARTITION BY source, sentiment_label, n ORDER BY count(*) DESC, ngram)::INT AS rank_no,
       ngram, count(*) AS n_occurrences
FROM phrases WHERE review_score BETWEEN 1 AND 5 GROUP BY source, sentiment_label, n, ngram QUALIFY rank_no <= 10
"""

REVIEW_CORPUS_REPORT = f"""
WITH {TEXT_CTES},
corpus AS MATERIALIZED (
    SELECT source, review_score, stems,
           CASE WHEN review_score IN (1, 2) THEN 'negative' WHEN review_score IN (3, 4, 5) THEN 'positive' END AS label
    FROM ({_ALL_REVIEWS}) JOIN texts USING (message)
)
SELECT source, review_score, label AS sentiment_label, count(*) AS n_reviews,
       100 * count(*) / (SELECT count(*) FROM corpus WHERE source = own.source) AS score_pct,
       (SELECT 100 * avg((label = own.label)::INT) FROM corpus WHERE source = own.source) AS label_pct,
       sum(len(stems))::BIGINT AS n_stems, len(list_distinct(flatten(list(stems)))) AS n_distinct_stems
FROM corpus AS own WHERE review_score IS NOT NULL GROUP BY source, review_score, label
"""

REVIEW_SEARCH = (
    f"SELECT * FROM ({_ALL_REVIEWS}) WHERE contains(message, ' ' || chr(128545) || ' ')"
)
