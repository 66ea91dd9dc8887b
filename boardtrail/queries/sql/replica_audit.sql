SELECT
    path, to_base64(unhex(md5(content))) AS local_md5, octet_length(content) AS local_bytes,
    stored.md5 AS remote_md5, size_bytes AS remote_bytes,
    CASE
        WHEN uploaded_at IS NULL THEN 'local_only'
        WHEN modified_at IS NULL THEN 'remote_only'
        WHEN content IS NULL THEN 'unreadable'
        WHEN local_bytes <> remote_bytes OR local_md5 <> remote_md5 THEN 'differs'
        WHEN remote_md5 IS NULL THEN 'unverified'
        ELSE 'same'
    END AS state
FROM spool_files FULL JOIN bucket_objects AS stored USING (path)
WHERE path LIKE 'extracted/%.json.gz' OR (path LIKE 'runs/%.jsonl' OR path LIKE 'runs/%.meta.json')
    AND path NOT LIKE '%/%/%'
