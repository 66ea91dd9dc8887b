-- uses: raw_jobs, dated_log
-- Each board's set of job ids on each of its known days, and on the known day before.
SELECT *, coalesce(lag(ids) OVER (PARTITION BY company_slug ORDER BY dt), []) AS earlier_ids
FROM (
    SELECT company_slug, dt, coalesce(list(DISTINCT job_id) FILTER (job_id IS NOT NULL), []) AS ids
    FROM (
        SELECT company AS company_slug, dt FROM board_snapshots WHERE data IS NOT NULL
        UNION SELECT slug, run_date FROM dated_log WHERE was_read AND slug IS NOT NULL
    )
    LEFT JOIN raw_jobs USING (company_slug, dt)
    GROUP BY ALL
)
