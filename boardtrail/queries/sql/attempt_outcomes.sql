-- uses: fetch_outcomes
-- How each of the three attempts would go for each usable list.
SELECT list_id, attempt, count(slug) AS boards, count(*) FILTER (status = 'failed') AS failed,
    failed * 2 <= boards AS passed
FROM (
    SELECT list_id, unnest([1, 2, 3]) AS attempt
    FROM company_lists
    WHERE json_type(if(json_valid(list_json), list_json, NULL), '$.companies') = 'ARRAY'
)
LEFT JOIN fetch_outcomes USING (list_id, attempt)
GROUP BY list_id, attempt
