-- uses: raw_jobs
WITH RECURSIVE listed AS (
    SELECT DISTINCT company_slug, job_id FROM raw_jobs
), reach (company_slug, member) AS (
    SELECT company, company FROM board_snapshots
    UNION
    SELECT reach.company_slug, other.company_slug
    FROM reach JOIN listed AS own ON own.company_slug = member JOIN listed AS other USING (job_id)
)
SELECT reach.company_slug, min(member) AS group_slug, count(DISTINCT member) AS group_boards,
    count(DISTINCT job_id) AS group_postings
FROM reach LEFT JOIN listed ON listed.company_slug = member
GROUP BY ALL
