-- uses: stage_run_log, stage_job_snapshots, stage_job_content
WITH faults AS (
    SELECT 'stage_run_log' AS table_name, run_id, company_slug, NULL::BIGINT AS job_id, [
        if(count(*) OVER (PARTITION BY run_id, company_slug) > 1, ['unique', 'run_id,company_slug'], NULL),
        if(run_id IS NULL, ['not_null', 'run_id'], NULL),
        if(company_slug IS NULL, ['not_null', 'company_slug'], NULL),
        if(status IS NULL, ['not_null', 'status'], NULL),
        if(run_started_at IS NULL, ['not_null', 'run_started_at'], NULL),
        if(status NOT IN ('ok', 'ok_empty', 'failed'), ['accepted_values', 'status'], NULL)
    ] AS checks
    FROM stage_run_log
    UNION ALL
    SELECT 'stage_job_snapshots', run_id, company_slug, job_id, [
        if(count(*) OVER (PARTITION BY run_id, company_slug, job_id) > 1,
            ['unique', 'run_id,company_slug,job_id'], NULL),
        if(run_id IS NULL, ['not_null', 'run_id'], NULL),
        if(company_slug IS NULL, ['not_null', 'company_slug'], NULL),
        if(dt IS NULL, ['not_null', 'dt'], NULL),
        if(location IS NULL, ['not_null', 'location'], NULL),
        if(job_id IS NULL, ['not_null', 'job_id'], NULL),
        if(extracted_at IS NULL, ['not_null', 'extracted_at'], NULL),
        if(content_hash IS NULL, ['not_null', 'content_hash'], NULL),
        if(content_hash NOT IN (SELECT content_hash FROM stage_job_content), ['relationships', 'content_hash'], NULL)
    ]
    FROM stage_job_snapshots
)
SELECT table_name, failed[1] AS check_name, failed[2] AS column_names, run_id, company_slug, job_id,
    count(*) AS violating_rows
FROM (SELECT *, unnest(checks) AS failed FROM faults)
WHERE failed IS NOT NULL
GROUP BY ALL
