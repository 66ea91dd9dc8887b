-- uses: raw_jobs, dated_log
SELECT job_id, company_slug, first_seen, last_seen,
    EXISTS (
        FROM dated_log WHERE slug = company_slug AND was_read AND run_date > last_seen AND run_date <= '2025-03-23'
    ) AS is_closed,
    title, absolute_url, location_name
FROM (
    SELECT DISTINCT ON (job_id) *, min(dt) OVER (PARTITION BY job_id) AS first_seen,
        max(dt) OVER (PARTITION BY job_id) AS last_seen
    FROM raw_jobs
    WHERE job_id IS NOT NULL AND dt <= '2025-03-23'
    ORDER BY job_id, company_slug, dt DESC, extracted_at DESC, run_id DESC, job_index DESC
)
