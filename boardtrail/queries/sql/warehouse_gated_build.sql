-- uses: quality_check_suite, stage_run_log, stage_job_snapshots, stage_job_content, job_lifecycle
WITH models (table_name, row_count, needs) AS (
    SELECT 'stage_run_log', count(*), []::VARCHAR[] FROM stage_run_log
    UNION ALL SELECT 'stage_job_snapshots', count(*), [] FROM stage_job_snapshots
    UNION ALL SELECT 'stage_job_content', count(*), [] FROM stage_job_content
    UNION ALL SELECT 'job_content_text', count(*), ['stage_job_content'] FROM stage_job_content
    UNION ALL SELECT 'job_lifecycle', count(*), ['stage_run_log', 'stage_job_snapshots'] FROM job_lifecycle
    UNION ALL SELECT 'job_postings_mart', count(*), ['stage_run_log', 'stage_job_snapshots', 'stage_job_content']
    FROM job_lifecycle
), judged AS (
    SELECT *,
        EXISTS (FROM quality_check_suite AS line
            WHERE NOT passed AND list_contains(needs, line.table_name)) AS is_skipped,
        (SELECT count(*) FROM quality_check_suite AS line
            WHERE NOT passed AND line.table_name = models.table_name) AS failures
    FROM models
)
SELECT
    table_name,
    CASE WHEN is_skipped THEN 'skipped' WHEN failures > 0 THEN 'failed' ELSE 'passed' END AS state,
    if(is_skipped, NULL, row_count) AS row_count,
    if(is_skipped, NULL, failures) AS failed_checks
FROM judged
