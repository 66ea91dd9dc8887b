-- uses: postings, titles
WITH followed AS (
    SELECT coalesce(job_role, 'other') AS job_role, days_observed, is_closed
    FROM postings LEFT JOIN titles USING (title)
    WHERE first_seen > (SELECT min(dt) FROM board_snapshots WHERE company = company_slug)
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY job_role ORDER BY days_observed) AS survival
FROM (
    SELECT job_role, days_observed,
        (SELECT count(*) FROM followed WHERE job_role = this.job_role
            AND days_observed >= this.days_observed) AS at_risk,
        count(*) FILTER (is_closed) AS closed, count(*) FILTER (NOT is_closed) AS censored
    FROM followed AS this
    GROUP BY job_role, days_observed
)
