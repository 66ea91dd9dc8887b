-- uses: raw_jobs
SELECT *, median(postings) OVER before AS baseline
FROM (
    SELECT company_slug, dt, count(DISTINCT job_id) AS postings
    FROM (SELECT DISTINCT company AS company_slug, dt FROM board_snapshots WHERE data IS NOT NULL)
    LEFT JOIN raw_jobs USING (company_slug, dt)
    GROUP BY ALL
)
WINDOW before AS (PARTITION BY company_slug ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER before >= 3 AND baseline >= 3 AND postings < baseline / 2
