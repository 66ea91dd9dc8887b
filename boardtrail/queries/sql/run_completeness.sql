-- uses: dated_log
SELECT
    run_id, status AS manifest_status, expected_companies, logged_companies, coalesce(lines, 0) AS log_rows,
    coalesce(status = 'completed' AND logged_companies = expected_companies, false) AS is_whole,
    coalesce(log_rows = expected_companies, false) AS log_complete
FROM (SELECT DISTINCT ON (run_id) * FROM run_manifests ORDER BY run_id, status = 'completed' DESC, status)
FULL JOIN (SELECT run_id, count(*) AS lines FROM dated_log GROUP BY run_id) USING (run_id)
