"""Reference implementation of review response parsing in DuckDB SQL. Tests compare the Spark job against it.

SQL has no HTML parser, so the query only handles plain `<p>` elements and the entities produced by HTML escaping.
"""

DECODE_REVIEW_RESPONSES = r"""
WITH current AS (
    SELECT status, body, unnest(regexp_extract(url,
        '^https://www\.loja\.example/reviews/MLB([0-9]+)/scroll'
            || '\?isItem=(true|false)&offset=(0|[1-9][0-9]{0,8})&limit=1$',
        ['product_id', 'is_item', 'at']))
    FROM fetched_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
chosen AS (
    SELECT product_id, "at"::INT AS review_offset, first.status IS DISTINCT FROM 200 AS used_fallback,
           if(used_fallback, second.body, first.body) AS body
    FROM (FROM current WHERE is_item = 'true') AS first
    FULL JOIN (FROM current WHERE is_item = 'false') AS second USING (product_id, "at")
),
payloads AS (
    SELECT *, try_cast(if(NOT starts_with(body, '<'), body,
        regexp_extract(body, '(?is)<p>(.*?)</p>', 1).replace('&quot;', '"').replace('&#x27;', '''')
            .replace('&#39;', '''').replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')) AS JSON) AS payload
    FROM chosen
),
outcomes AS (
    SELECT *, payload -> '$.reviews[0].rating' AS rating, payload -> '$.reviews[0].comment.content.text' AS text,
           CASE WHEN json_type(payload, '$.reviews[0]') IS DISTINCT FROM 'OBJECT' THEN 'broken'
                WHEN len(json_keys(payload, '$.reviews[0]')) <> 1 THEN 'review'
                WHEN json_type(payload, '$.message') = 'VARCHAR' AND (payload ->> '$.message') <> '' THEN 'skip'
                ELSE 'end' END AS outcome
    FROM payloads
)
SELECT product_id, review_offset, used_fallback, outcome,
       CASE WHEN outcome = 'review' AND regexp_full_match(rating, '-?[0-9]+|"[0-9]+"')
            THEN try_cast(rating ->> '$' AS INT) END AS score,
       CASE WHEN outcome = 'review' AND json_type(text) = 'VARCHAR' THEN text ->> '$' END AS comment
FROM outcomes
"""
