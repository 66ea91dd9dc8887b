-- uses: board_states
SELECT company_slug, job_id, dt AS event_date,
    CASE WHEN NOT list_contains(ids, job_id) THEN 'closed' WHEN row_number() OVER listing = 1 THEN 'opened'
        ELSE 'reopened' END AS event,
    dt - lag(dt) OVER listing AS days_since_previous
FROM (SELECT *, unnest(list_distinct(ids || earlier_ids)) AS job_id FROM board_states)
WHERE list_contains(ids, job_id) <> list_contains(earlier_ids, job_id)
WINDOW listing AS (PARTITION BY company_slug, job_id ORDER BY dt)
