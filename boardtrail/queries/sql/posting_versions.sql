-- uses: daily_jobs
SELECT company_slug, job_id, row_number() OVER listing AS version_number, content_hash, valid_from,
    lead(valid_from) OVER listing AS valid_to, last_seen, days_seen, title
FROM (
    SELECT company_slug, job_id, content_hash, min(dt) AS valid_from, max(dt) AS last_seen, count(*) AS days_seen,
        first(title ORDER BY dt) AS title
    FROM (
        SELECT *, row_number() OVER (PARTITION BY company_slug, job_id ORDER BY dt)
            - row_number() OVER (PARTITION BY company_slug, job_id, content_hash ORDER BY dt) AS island
        FROM daily_jobs
    )
    GROUP BY company_slug, job_id, content_hash, island
)
WINDOW listing AS (PARTITION BY company_slug, job_id ORDER BY valid_from)
