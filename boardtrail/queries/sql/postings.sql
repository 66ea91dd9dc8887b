-- uses: stored_sightings, job_lifecycle, job_content_text
-- The postings table without its build time.
SELECT DISTINCT ON (job_id)
    job_id, company_slug, company_name, title, absolute_url, employment, language, location,
    try_cast(first_published AS TIMESTAMPTZ) AS first_published, departments, offices, content_text,
    content_word_count, first_seen, last_seen, is_closed, last_seen - first_seen + 1 AS days_observed
FROM job_lifecycle
JOIN stored_sightings USING (job_id, company_slug)
LEFT JOIN job_content_text USING (content_hash)
ORDER BY job_id, dt DESC, extracted_at DESC, run_id DESC, job_index DESC
