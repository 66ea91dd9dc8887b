-- uses: quality_violations, stage_run_log, stage_job_content, postings
WITH checks AS (
    SELECT table_name, check_name, unnest(subjects) AS column_names
    FROM (VALUES
        ('stage_run_log', 'unique', ['run_id,company_slug']),
        ('stage_run_log', 'not_null', ['run_id', 'company_slug', 'status', 'run_started_at']),
        ('stage_run_log', 'accepted_values', ['status']),
        ('stage_job_snapshots', 'unique', ['run_id,company_slug,job_id']),
        ('stage_job_snapshots', 'not_null',
            ['run_id', 'company_slug', 'dt', 'location', 'job_id', 'extracted_at', 'content_hash']),
        ('stage_job_snapshots', 'relationships', ['content_hash']),
        ('stage_job_content', 'unique', ['content_hash']),
        ('stage_job_content', 'not_null', ['content_hash', 'first_seen_dt', 'content', 'departments', 'offices']),
        ('job_postings_mart', 'unique', ['job_id'])
    ) AS suite (table_name, check_name, subjects)
), found AS (
    SELECT table_name, check_name, column_names, if(check_name = 'unique', 1, violating_rows) AS weight
    FROM quality_violations WHERE check_name <> 'accepted_values'
    UNION ALL
    SELECT 'stage_run_log', 'accepted_values', 'status', count(DISTINCT status)
    FROM stage_run_log WHERE status NOT IN ('ok', 'ok_empty', 'failed')
    UNION ALL
    SELECT 'stage_job_content', 'not_null', name, value::INTEGER
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM stage_job_content) ON COLUMNS(*))
    UNION ALL
    SELECT 'stage_job_content', 'unique', 'content_hash', 1 FROM stage_job_content
        GROUP BY content_hash HAVING count(*) > 1
    UNION ALL
    SELECT 'job_postings_mart', 'unique', 'job_id', 1 FROM postings GROUP BY job_id HAVING count(*) > 1
)
SELECT checks.*, coalesce(sum(weight), 0)::BIGINT AS violations, coalesce(sum(weight), 0) = 0 AS passed
FROM checks LEFT JOIN found USING (table_name, check_name, column_names)
GROUP BY ALL
