-- uses: postings, titles
SELECT place, count(*) AS postings, count(*) FILTER (NOT is_closed) AS open_postings,
    count(job_role) FILTER (NOT is_closed) AS open_data_roles, count(DISTINCT company_slug) AS companies,
    sum(1 / greatest(len(places), 1)) AS weighted_postings
FROM (
    SELECT *, unnest(if(len(places) > 0, places, ['(none)'])) AS place
    FROM (
        SELECT company_slug, is_closed, job_role,
            list_distinct([lower(item) FOR item IN location IF item <> '']) AS places
        FROM postings LEFT JOIN titles USING (title)
    )
)
GROUP BY place
