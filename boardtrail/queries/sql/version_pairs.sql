-- uses: posting_versions
-- Each later version twice: once with its own hash, and once with that of the version before.
SELECT newer.company_slug, newer.job_id, newer.version_number, newer.valid_from, side.content_hash,
    if(side.version_number = newer.version_number, 'added', 'removed') AS change
FROM posting_versions AS newer
JOIN posting_versions AS side USING (company_slug, job_id)
WHERE newer.version_number > 1 AND newer.version_number - side.version_number IN (0, 1)
