-- uses: job_content_text
SELECT entity, count(*) AS occurrences, count(DISTINCT content_hash) AS bodies, min(first_seen_dt) AS first_seen_dt
FROM (
    SELECT *, unnest(regexp_extract_all(content_text, '&([[:alpha:]][[:alnum:]]*|#\d+|#[xX][[:xdigit:]]+);')) AS entity
    FROM job_content_text
)
GROUP BY entity
