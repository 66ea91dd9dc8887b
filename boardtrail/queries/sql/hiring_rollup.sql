-- uses: postings, posting_departments
SELECT grain, company_slug, department, count(job_id) AS postings, count(*) FILTER (NOT is_closed) AS open_postings,
    count(*) FILTER (is_closed) AS closed_postings, avg(days_observed) FILTER (is_closed) AS mean_days_closed
FROM (
    SELECT 'department' AS grain, * FROM posting_departments
    UNION ALL BY NAME SELECT 'company' AS grain, job_id, company_slug, is_closed, days_observed FROM postings
    UNION ALL BY NAME SELECT 'all' AS grain, job_id, is_closed, days_observed FROM postings
    UNION ALL BY NAME SELECT 'all' AS grain
)
GROUP BY ALL
