WITH arrivals AS (
    SELECT DISTINCT run_id, company, dt, timezone('UTC', landed_at)::DATE AS landed_on,
        coalesce(list_transform(data.jobs, lambda job: job.id), []) AS ids
    FROM board_snapshots
), judged AS (
    SELECT *, EXISTS (
        FROM arrivals AS other WHERE len(other.ids) > 0 AND other.dt > this.dt AND other.landed_on < this.landed_on
    ) AS is_missed
    FROM arrivals AS this
), loaded AS (
    SELECT DISTINCT unnest(ids) AS id FROM judged WHERE NOT is_missed
)
SELECT run_id, company AS company_slug, dt, landed_on - dt AS days_late, len(ids) AS sightings,
    count(DISTINCT missed.id) FILTER (loaded.id IS NULL) AS lost_postings
FROM (SELECT *, unnest(ids || [NULL]) AS id FROM judged WHERE is_missed) AS missed
LEFT JOIN loaded ON loaded.id = missed.id
GROUP BY ALL
