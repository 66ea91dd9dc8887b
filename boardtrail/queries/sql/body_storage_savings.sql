-- uses: hashed_jobs
SELECT company_slug, sum(seen)::BIGINT AS sightings, count(*) AS bodies, coalesce(sum(raw), 0)::BIGINT AS raw_bytes,
    coalesce(sum(kept), 0)::BIGINT AS stored_bytes, raw_bytes / nullif(stored_bytes, 0) AS savings_factor
FROM (
    SELECT company_slug, count(*) AS seen, sum(strlen(content)) AS raw, strlen(min(content)) AS kept
    FROM hashed_jobs GROUP BY company_slug, content_hash
)
GROUP BY company_slug
