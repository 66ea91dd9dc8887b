-- uses: postings, kept_jobs as raw_jobs, kept_log as dated_log
SELECT job_id, company_slug, first_seen, last_seen, is_closed, title, location, departments, content_word_count,
    days_observed
FROM postings
