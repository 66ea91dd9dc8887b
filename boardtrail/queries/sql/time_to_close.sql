-- uses: posting_departments
SELECT department, count(*) AS postings, avg(days_observed) AS mean_days,
    quantile_cont(days_observed, 0.5) AS median_days,
    quantile_cont(days_observed, 0.9) AS p90_days, max(days_observed) AS max_days
FROM posting_departments
WHERE is_closed
GROUP BY department
