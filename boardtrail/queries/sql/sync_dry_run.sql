-- uses: replica_audit
SELECT path, if(state = 'local_only', 'missing', 'changed') AS due
FROM replica_audit
WHERE state = 'local_only' OR state <> 'remote_only' AND path LIKE '%.meta.json'
    AND (local_md5 = remote_md5) IS NOT true
