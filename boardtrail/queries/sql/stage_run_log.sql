SELECT run_id, slug AS company_slug, status, job_count, error, try_cast(extracted_at AS TIMESTAMPTZ) AS run_started_at
FROM run_log
