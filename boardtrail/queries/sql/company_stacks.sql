-- uses: postings, posting_skills
SELECT company_slug,
    (row_number() OVER (PARTITION BY company_slug ORDER BY count(*) DESC, skill_id))::INTEGER AS skill_rank,
    skill_id, skill_name, count(*) AS postings, count(*) / listed AS share
FROM (SELECT job_id, company_slug, count(*) OVER (PARTITION BY company_slug) AS listed FROM postings)
JOIN posting_skills USING (job_id)
GROUP BY company_slug, skill_id, skill_name, listed
QUALIFY skill_rank <= 5
