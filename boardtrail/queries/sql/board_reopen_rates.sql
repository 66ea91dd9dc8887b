-- uses: posting_events
SELECT company_slug, count(*) AS closures, count(gap) AS reopened, median(gap) AS median_gap_days,
    max(gap) AS max_gap_days, reopened / closures AS reopen_rate
FROM (
    SELECT *, lead(event_date) OVER (PARTITION BY company_slug, job_id ORDER BY event_date) - event_date AS gap
    FROM posting_events
)
WHERE event = 'closed'
GROUP BY company_slug
