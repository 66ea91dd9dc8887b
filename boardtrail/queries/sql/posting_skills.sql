-- uses: postings, text_skills
SELECT DISTINCT job_id, skill_id, skill_name FROM postings JOIN text_skills USING (content_text)
