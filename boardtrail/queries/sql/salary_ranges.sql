-- uses: postings
SELECT job_id, company_slug, CASE found.sign WHEN '€' THEN 'EUR' WHEN '£' THEN 'GBP' ELSE 'USD' END AS currency,
    list_min(amounts) AS salary_min, list_max(amounts) AS salary_max
FROM (
    SELECT *, [
        try_cast(regexp_replace(amount, '\D', '', 'g') AS BIGINT) * if(amount ILIKE '%k', 1000, 1)
        FOR amount IN [found.low, found.high]
    ] AS amounts
    FROM (
        SELECT job_id, company_slug, regexp_extract(
            content_text,
            '([€£$]) ?(\d{1,3}(?:k|K|(?:[,. ]\d{3})+)) ?(?:-|–|to)(?: ?[€£$])? ?(\d{1,3}(?:k|K|(?:[,. ]\d{3})+))',
            ['sign', 'low', 'high']
        ) AS found
        FROM postings
    )
)
WHERE found.sign <> ''
