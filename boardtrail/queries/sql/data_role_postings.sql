-- uses: postings, titles
SELECT job_id, job_role, company_slug, title, location, first_seen, last_seen, is_closed
FROM postings JOIN titles USING (title)
WHERE job_role IS NOT NULL
