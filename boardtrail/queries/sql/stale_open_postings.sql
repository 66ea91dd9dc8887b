-- uses: job_lifecycle, dated_log
SELECT *, if(failed_days > 0, 'failing', 'not_fetched') AS reason
FROM (
    SELECT job_id, company_slug, last_seen, (SELECT max(dt) FROM board_snapshots) - last_seen AS days_unseen,
        (SELECT count(DISTINCT run_date) FROM dated_log
            WHERE slug = company_slug AND status = 'failed' AND run_date > last_seen) AS failed_days
    FROM job_lifecycle
    WHERE NOT is_closed
)
WHERE days_unseen >= 3
