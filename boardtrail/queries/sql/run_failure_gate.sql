-- uses: dated_log
SELECT
    run_id, count(*) AS attempted, count(*) FILTER (was_read) AS succeeded,
    count(*) FILTER (status = 'failed') AS failed,
    coalesce(list(DISTINCT slug ORDER BY slug) FILTER (status = 'failed' AND slug IS NOT NULL), []) AS failed_slugs,
    NOT failed > attempted / 2 AS passed
FROM dated_log
GROUP BY run_id
