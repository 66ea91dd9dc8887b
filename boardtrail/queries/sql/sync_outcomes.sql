-- uses: replica_audit, sync_dry_run
-- Each local file's outcome in a sync, without the wording of errors.
SELECT
    path, CASE WHEN due IS NULL THEN 'skipped' WHEN local_md5 IS NULL THEN 'failed' ELSE 'uploaded' END AS outcome,
    if(due IS NULL, NULL, local_md5) AS copied_md5, if(due IS NULL, NULL, local_bytes) AS copied_bytes
FROM replica_audit LEFT JOIN sync_dry_run USING (path)
WHERE state <> 'remote_only'
