-- uses: dated_log
SELECT
    slug AS company_slug, count(*) AS attempts, count(*) FILTER (was_read) AS successes,
    count(*) FILTER (status = 'ok_empty') AS empties, count(*) FILTER (status = 'failed') AS failures,
    successes / attempts AS success_rate, max(run_date) FILTER (was_read) AS last_success,
    (SELECT max(run_date) FROM dated_log) - last_success AS days_since_success
FROM dated_log
WHERE slug IS NOT NULL
GROUP BY slug
