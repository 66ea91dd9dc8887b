-- uses: stage_job_content, plain_text
SELECT
    content_hash, first_seen_dt, departments, offices, text AS content_text, length(text) AS content_char_count,
    len(regexp_extract_all(text, '[ \t\n\f\r]+')) + 1 AS content_word_count
FROM stage_job_content JOIN plain_text ON key = content_hash
