-- uses: posting_skills, data_role_postings
WITH RECURSIVE bundles AS (
    SELECT job_id, []::BIGINT[] AS ids, count(*) OVER () AS baskets FROM data_role_postings
    UNION ALL
    SELECT job_id, ids || [skill_id] AS grown, baskets
    FROM bundles JOIN posting_skills USING (job_id)
    WHERE len(ids) = 0 OR skill_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) * 50 >= greatest(100, baskets)
)
SELECT array_to_string(ids, ',') AS skill_ids, len(ids)::INTEGER AS bundle_size, count(*) AS postings,
    count(*) / baskets AS support
FROM bundles
WHERE len(ids) >= 2
GROUP BY ids, baskets
