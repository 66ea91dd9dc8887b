-- uses: board_states
SELECT company_slug, dt + gap::INTEGER AS dt, len(ids) AS open_postings,
    if(gap = 0, len(ids) - len(list_intersect(ids, earlier_ids)), 0) AS added,
    if(gap = 0, len(earlier_ids) - len(list_intersect(ids, earlier_ids)), 0) AS removed,
    gap > 0 AS is_carried
FROM (
    SELECT *, unnest(range(coalesce(next_dt, (SELECT max(dt) + 1 FROM board_states)) - dt)) AS gap
    FROM (SELECT *, lead(dt) OVER (PARTITION BY company_slug ORDER BY dt) AS next_dt FROM board_states)
)
