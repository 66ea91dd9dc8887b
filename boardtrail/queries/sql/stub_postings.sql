-- uses: postings
SELECT job_id, company_slug, title, is_closed, content_word_count,
    CASE WHEN content_text IS NULL THEN 'missing' WHEN trim(content_text, e' \n') = '' THEN 'blank'
        ELSE 'short' END AS reason
FROM postings
WHERE coalesce(content_word_count, 0) < 30
