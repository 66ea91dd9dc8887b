-- uses: postings, data_role_postings
SELECT job_role, min_years, count(*) AS postings, count(*) / sum(count(*)) OVER (PARTITION BY job_role) AS share
FROM (
    SELECT job_role,
        try_cast(
            regexp_extract(content_text, '(?i)(?:^|\D)(\d{1,2})(?:\+|[-–]\d{1,2})? years of experience', 1) AS INTEGER
        ) AS min_years
    FROM data_role_postings JOIN postings USING (job_id)
)
GROUP BY job_role, min_years
