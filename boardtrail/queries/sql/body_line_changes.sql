-- uses: version_pairs, job_content_text
SELECT company_slug, job_id, version_number, line, valid_from, min(change) AS change
FROM (
    SELECT version_pairs.*, unnest(string_split(content_text, e'\n')) AS line
    FROM version_pairs JOIN job_content_text USING (content_hash)
)
WHERE line <> ''
GROUP BY company_slug, job_id, version_number, line, valid_from
HAVING count(DISTINCT change) = 1
