-- The distinct log rows, with the UTC date of their run and whether they read their board.
SELECT DISTINCT *,
    timezone('UTC', extracted_at::TIMESTAMPTZ)::DATE AS run_date,
    coalesce(status IN ('ok', 'ok_empty'), false) AS was_read
FROM run_log
