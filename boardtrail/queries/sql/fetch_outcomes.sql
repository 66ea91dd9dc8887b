-- uses: list_entries
-- What each of the three attempts would log for each verified board.
WITH answers AS (
    SELECT list_id, slug, attempt,
        if(status_code = 200 AND elapsed_ms <= 10000 AND json_valid(body), body, NULL) AS answer
    FROM (SELECT DISTINCT list_id, slug, unnest([1, 2, 3]) AS attempt FROM list_entries WHERE flag = 'true')
    LEFT JOIN board_responses USING (list_id, slug, attempt)
), counted AS (
    SELECT *, CASE WHEN json_type(answer) = 'OBJECT'
        AND coalesce(json_type(answer, '$.jobs'), 'NULL') IN ('ARRAY', 'NULL')
        THEN coalesce(json_array_length(answer, '$.jobs'), 0)::BIGINT END AS job_count
    FROM answers
)
SELECT list_id, slug, attempt, CASE WHEN job_count > 0 THEN 'ok' WHEN job_count = 0 THEN 'ok_empty'
    ELSE 'failed' END AS status, job_count
FROM counted
