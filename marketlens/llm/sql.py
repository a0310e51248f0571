"""Reference DuckDB SQL for some of the queries, comparing words rather than hashes. Used to test the Spark jobs."""

_SPLIT_WORDS_CTE = r"""
split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)"""

LANGUAGE_MODEL_SCORES = f"""
WITH {_SPLIT_WORDS_CTE},
ngrams AS (
    SELECT doc_id, place, unnest([0, 1, 2, 3]) AS n, lower(unnest(['', word, pair, triple])) AS ngram
    FROM (
        SELECT *, lag(word) OVER text || ' ' || word AS pair, lag(word, 2) OVER text || ' ' || pair AS triple
        FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    )
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY ngram) - count(*) OVER (PARTITION BY ngram, doc_id) AS elsewhere
    FROM ngrams WHERE ngram IS NOT NULL
),
scored AS (
    SELECT own.doc_id, least(own.place, 3) - max(own.n) AS given_up, max(own.elsewhere) = 0 AS is_unknown,
           arg_max(greatest(own.elsewhere, 1) / greatest(context.elsewhere, 1), own.n) * 0.4 ** given_up AS score
    FROM counted AS own
    JOIN counted AS context
      ON (context.doc_id, context.n, context.place) = (own.doc_id, own.n - 1, own.place - (own.n > 1)::INT)
    WHERE own.n = 1 OR own.elsewhere > 0
    GROUP BY own.doc_id, own.place
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (given_up > 0) AS n_backed_off,
       count(*) FILTER (is_unknown) AS n_unknown, coalesce(sum(log10(score)), 0) AS log10_score,
       10 ** -avg(log10(score)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH {_SPLIT_WORDS_CTE},
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
removed AS (
    SELECT DISTINCT doc_id, place + unnest(range(50)) AS place, true AS is_removed
    FROM (FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id)
)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN (words LEFT JOIN removed USING (doc_id, place)) USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, newest, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           max(page_id) OVER (PARTITION BY html) AS newest, payload_bytes >= 1000 AND page_id < newest AS revisits
    FROM pages
)
"""
