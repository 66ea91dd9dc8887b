SELECT run_id, company_slug,
    CASE WHEN archived_jobs IS NULL THEN 'missing_snapshot' WHEN lines IS NULL THEN 'unlogged_snapshot'
        ELSE 'count_mismatch' END AS finding,
    archived_jobs, logged_jobs
FROM (
    SELECT DISTINCT run_id, company AS company_slug, coalesce(len(data.jobs), 0) AS archived_jobs FROM board_snapshots
)
FULL JOIN (
    SELECT run_id, slug AS company_slug, max(job_count) AS logged_jobs, count(*) AS lines
    FROM run_log WHERE slug IS NOT NULL AND status IN ('ok', 'ok_empty') GROUP BY ALL
) USING (run_id, company_slug)
WHERE (archived_jobs = logged_jobs) IS NOT true
