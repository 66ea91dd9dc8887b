-- uses: hashed_jobs
-- The sightings behind the lifecycle and the postings: all of them, unless a statement is given others.
SELECT * EXCLUDE (content, departments, offices) FROM hashed_jobs
