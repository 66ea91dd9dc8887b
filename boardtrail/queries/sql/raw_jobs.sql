-- One row per element of data.jobs, with its raw fields.
SELECT
    run_id, company AS company_slug, dt, landed_at, extracted_at::TIMESTAMPTZ AS extracted_at,
    job_index::INTEGER AS job_index, job.id AS job_id, job.title, job.company_name, job.absolute_url,
    job.employment, job.language, job.updated_at, job.first_published, job.content,
    job.location.name AS location_name,
    list_transform(job.departments, lambda entry: entry.name) AS departments,
    list_transform(job.offices, lambda entry: entry.name) AS offices
FROM (
    SELECT * EXCLUDE (data), unnest(data.jobs) AS job, generate_subscripts(data.jobs, 1) AS job_index
    FROM board_snapshots
)
