-- uses: version_pairs, text_skills
SELECT skill_id, skill_name, count(*) FILTER (change = 'added') AS times_added,
    count(*) FILTER (change = 'removed') AS times_removed, count(DISTINCT job_id) AS postings
FROM (
    SELECT * FROM version_pairs JOIN text_skills USING (content_hash)
    QUALIFY count(*) OVER (PARTITION BY company_slug, job_id, version_number, skill_id) = 1
)
GROUP BY ALL
