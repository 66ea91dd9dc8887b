-- uses: job_lifecycle, dated_log
SELECT job_id, company_slug, last_seen, min(run_date) AS closed_on, count(DISTINCT run_date) AS confirming_days,
    bool_or(EXISTS (FROM board_snapshots AS file
        WHERE file.run_id = witness.run_id AND company = slug)) AS has_snapshot,
    bool_or(run_id IN (
        SELECT run_id FROM run_manifests WHERE status = 'completed' AND logged_companies = expected_companies
    )) AS in_whole_run
FROM job_lifecycle JOIN dated_log AS witness ON slug = company_slug AND was_read AND run_date > last_seen
WHERE is_closed
GROUP BY job_id, company_slug, last_seen
