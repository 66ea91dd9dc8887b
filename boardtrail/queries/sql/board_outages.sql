-- uses: dated_log
WITH days AS (
    SELECT slug, run_date, bool_or(was_read) AS is_up FROM dated_log WHERE slug IS NOT NULL GROUP BY ALL
), outages AS (
    SELECT slug AS company_slug, min(run_date) AS first_day, max(run_date) AS last_day, count(*) AS down_days
    FROM (SELECT *, count(*) FILTER (is_up) OVER (PARTITION BY slug ORDER BY run_date) AS ups FROM days)
    WHERE NOT is_up
    GROUP BY slug, ups
)
SELECT *, (SELECT min(run_date) FROM days WHERE slug = company_slug AND is_up AND run_date > last_day) AS recovered_on
FROM outages
