-- uses: postings
WITH documents AS (
    SELECT job_id, company_slug, title, regexp_extract_all(
        translate(concat(title, ' ', content_text), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\pL\p{Nd}]+'
    ) AS tokens
    FROM postings
    WHERE NOT is_closed
), matches AS (
    SELECT job_id, company_slug, title, length, count(*) AS f, count(*) OVER (PARTITION BY token) AS n,
        (SELECT count(*) FROM documents) AS total, (SELECT avg(len(tokens)) FROM documents) AS mean_length
    FROM (SELECT * EXCLUDE (tokens), len(tokens) AS length, unnest(tokens) AS token FROM documents)
    WHERE token IN ('senior', 'data', 'engineer', 'sql', 'streams')
    GROUP BY job_id, company_slug, title, length, token
)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, job_id))::INTEGER AS hit_rank, *
FROM (
    SELECT job_id, company_slug, title,
        sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM matches
    GROUP BY ALL
)
QUALIFY hit_rank <= 50
