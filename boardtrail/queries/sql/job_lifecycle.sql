-- uses: stored_sightings, dated_log
SELECT span.*, count(run_date) > 0 AS is_closed
FROM (
    SELECT job_id, min(company_slug) AS company_slug, min(dt) AS first_seen, max(dt) AS last_seen
    FROM stored_sightings
    WHERE job_id IS NOT NULL
    GROUP BY job_id
) AS span
LEFT JOIN dated_log ON slug = company_slug AND was_read AND run_date > last_seen
GROUP BY ALL
