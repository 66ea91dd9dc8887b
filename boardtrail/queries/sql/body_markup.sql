-- uses: stage_job_content
-- The documents that plain_text converts unless it is given others.
SELECT content_hash AS key, content AS markup FROM stage_job_content
