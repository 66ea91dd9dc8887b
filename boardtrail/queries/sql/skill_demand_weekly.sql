-- uses: hashed_jobs, titles, text_skills
WITH weekly AS (
    SELECT DISTINCT ON (week_start, job_id) date_trunc('week', dt)::DATE AS week_start, job_id, title, content_hash
    FROM hashed_jobs
    WHERE job_id IS NOT NULL
    ORDER BY week_start, job_id, dt DESC, extracted_at DESC, run_id DESC, company_slug DESC, job_index DESC
)
SELECT week_start, job_role, skill_id, skill_name, count(*) AS postings, role_postings,
    count(*) / role_postings AS share
FROM (
    SELECT *, count(*) OVER (PARTITION BY week_start, job_role) AS role_postings FROM weekly JOIN titles USING (title)
)
JOIN text_skills USING (content_hash)
WHERE job_role IS NOT NULL
GROUP BY week_start, job_role, skill_id, skill_name, role_postings
