-- uses: job_content_text
-- Each body with the skills that it mentions, found by trying every term on every text.
-- Whatever is no letter or digit is put in brackets, so a term is delimited where it lies between two of them.
SELECT DISTINCT content_hash, content_text, skill_id, skill_name
FROM (
    SELECT *,
        chr(2) || regexp_replace(lower(content_text), '[^\pL\p{Nd}]', chr(1) || '\0' || chr(2), 'g') || chr(1) AS marked
    FROM job_content_text
) AS text
JOIN (
    SELECT *, chr(2) || regexp_replace(lower(term), '[^\pL\p{Nd}]', chr(1) || '\0' || chr(2), 'g') || chr(1) AS marked
    FROM (SELECT *, unnest(terms) AS term FROM skill_catalog)
    WHERE term <> ''
) AS wanted ON contains(text.marked, wanted.marked)
