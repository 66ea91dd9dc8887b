-- uses: raw_jobs
-- Each distinct title with its normal form and data role.
SELECT title,
    trim(regexp_replace(
        translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t\n\f\r]+', ' ', 'g'
    ), ' ') AS normal_title,
    CASE
        WHEN normal_title LIKE '%analytics engineer%' THEN 'analytics_engineering'
        WHEN normal_title LIKE '%data engineer%' THEN 'data_engineering'
    END AS job_role
FROM (SELECT DISTINCT title FROM raw_jobs)
