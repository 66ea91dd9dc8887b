-- uses: postings
SELECT job_id, company_slug, is_closed, days_observed,
    unnest(if(len(list_distinct(departments)) > 0, list_distinct(departments), ['(none)'])) AS department
FROM postings
