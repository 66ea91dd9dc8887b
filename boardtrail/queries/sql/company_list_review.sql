-- uses: list_entries, dated_log
SELECT *, is_verified AND coalesce(last_success + 7 <= (SELECT max(run_date) FROM dated_log), true) AS is_dead
FROM (
    SELECT
        list_id, slug, count(*) AS entries, count(*) FILTER (flag = 'true') > 0 AS is_verified,
        bool_or(flag_type IS DISTINCT FROM 'BOOLEAN') AS has_odd_flag,
        (SELECT max(run_date) FROM dated_log WHERE was_read AND dated_log.slug = list_entries.slug) AS last_success
    FROM list_entries
    GROUP BY list_id, slug
)
