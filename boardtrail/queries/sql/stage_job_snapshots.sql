-- uses: hashed_jobs
SELECT
    run_id, company_slug, dt, extracted_at, company_name, absolute_url, employment, language, job_id, title, location,
    try_cast(updated_at AS TIMESTAMPTZ) AS updated_at, try_cast(first_published AS TIMESTAMPTZ) AS first_published,
    content_hash
FROM hashed_jobs
