-- uses: hashed_jobs
SELECT content_hash, min(dt) AS first_seen_dt, min(COLUMNS(['content', 'departments', 'offices']))
FROM hashed_jobs
GROUP BY ALL
