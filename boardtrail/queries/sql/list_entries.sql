-- The entries with a string slug of each valid company list.
SELECT list_id, entry ->> 'slug' AS slug, json_type(entry, '$.verified') AS flag_type,
    (entry -> 'verified')::VARCHAR AS flag
FROM (
    SELECT list_id, unnest(json_extract(if(json_valid(list_json), list_json, NULL), '$.companies[*]')) AS entry
    FROM company_lists
)
WHERE json_type(entry, '$.slug') = 'VARCHAR'
