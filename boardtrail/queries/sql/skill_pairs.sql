-- uses: posting_skills
WITH mentions AS (SELECT *, count(*) OVER (PARTITION BY skill_id) AS holders FROM posting_skills)
SELECT *, together * (SELECT count(DISTINCT job_id) FROM mentions) / (postings_a * postings_b) AS lift,
    together / (postings_a + postings_b - together) AS jaccard
FROM (
    SELECT a.skill_id AS skill_a, b.skill_id AS skill_b, count(*) AS together, a.holders AS postings_a,
        b.holders AS postings_b
    FROM mentions AS a JOIN mentions AS b ON a.job_id = b.job_id AND a.skill_id < b.skill_id
    GROUP BY ALL
)
WHERE together >= 2
