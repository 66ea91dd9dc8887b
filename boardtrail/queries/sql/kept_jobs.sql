-- uses: raw_jobs
-- The sightings that pass the quarantine.
SELECT DISTINCT ON (run_id, company_slug, job_id) *
FROM raw_jobs
WHERE COLUMNS(['job_id', 'location_name', 'content', 'departments', 'offices']) IS NOT NULL
ORDER BY run_id, company_slug, job_id, job_index DESC
