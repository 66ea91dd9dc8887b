-- uses: hashed_jobs
-- The last sighting of each board, job id and day.
SELECT DISTINCT ON (company_slug, job_id, dt) * EXCLUDE (content)
FROM hashed_jobs
WHERE job_id IS NOT NULL
ORDER BY company_slug, job_id, dt, extracted_at DESC, run_id DESC, job_index DESC
