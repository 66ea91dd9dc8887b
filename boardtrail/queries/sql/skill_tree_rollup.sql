-- uses: posting_skills
WITH RECURSIVE family (skill_id, skill_name, member) AS (
    SELECT skill_id, skill_name, skill_id FROM skill_catalog
    UNION
    SELECT family.skill_id, family.skill_name, child.skill_id FROM family
        JOIN skill_catalog AS child ON parent_id = member
)
SELECT family.skill_id, family.skill_name, count(DISTINCT member) AS family_size,
    count(job_id) FILTER (member = family.skill_id) AS direct_postings, count(DISTINCT job_id) AS total_postings
FROM family LEFT JOIN posting_skills ON posting_skills.skill_id = member
GROUP BY ALL
