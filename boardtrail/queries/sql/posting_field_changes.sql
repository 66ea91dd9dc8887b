-- uses: daily_jobs
SELECT company_slug, job_id, dt, name AS field_name,
    lag(value) OVER (PARTITION BY company_slug, job_id, name ORDER BY dt) AS old_value, value AS new_value
FROM (
    UNPIVOT (
        SELECT company_slug, job_id, dt, coalesce(COLUMNS(['title', 'absolute_url', 'employment']), ''),
            coalesce(list_aggregate(list_sort(COLUMNS(['location', 'departments', 'offices'])), 'string_agg', ';'), '')
        FROM daily_jobs
    ) ON COLUMNS(* EXCLUDE (company_slug, job_id, dt))
)
QUALIFY old_value <> new_value
