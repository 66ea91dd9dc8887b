-- uses: dated_log
-- The log rows that pass the quarantine.
SELECT DISTINCT ON (run_id, slug) *
FROM dated_log
WHERE slug IS NOT NULL AND status IN ('ok', 'ok_empty', 'failed')
ORDER BY run_id, slug, logged_at::TIMESTAMPTZ DESC, status, extracted_at
