-- uses: dated_log
SELECT
    run_date, coalesce(regexp_replace(error, 'https?://[^ \t\r\n]*', '<url>', 'g'), 'unknown') AS cause,
    count(*) AS failures, count(DISTINCT slug) AS boards, count(DISTINCT slug) FILTER (recovered) AS recovered_boards
FROM (SELECT *, bool_or(was_read) OVER (PARTITION BY slug, run_date) AS recovered FROM dated_log)
WHERE status = 'failed'
GROUP BY ALL
