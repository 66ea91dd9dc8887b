-- uses: daily_jobs
SELECT company_slug, dt, count(*) AS compared, count(*) FILTER (same_hash AND moved) AS touched,
    count(*) FILTER (NOT same_hash) AS edited
FROM (
    SELECT company_slug, dt, content_hash = lag(content_hash) OVER listing AS same_hash,
        try_cast(updated_at AS TIMESTAMPTZ) <> try_cast(lag(updated_at) OVER listing AS TIMESTAMPTZ) AS moved
    FROM daily_jobs
    WINDOW listing AS (PARTITION BY company_slug, job_id ORDER BY dt)
)
WHERE same_hash IS NOT NULL
GROUP BY ALL
HAVING touched >= 2 AND touched > compared / 2
