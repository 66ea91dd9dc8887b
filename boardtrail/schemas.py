"""Explicit schemas for the raw records and the warehouse tables.

Schemas are never inferred: inference would open every file, and schema drift could change a table's column types.
"""

OK = "ok"
OK_EMPTY = "ok_empty"
FAILED = "failed"
FETCH_STATUSES = (OK, OK_EMPTY, FAILED)

RUNNING = "running"
COMPLETED = "completed"

JOB_ATTRIBUTES = (
    "title string, company_name string, absolute_url string, employment string, language string, "
    "location struct<name string>, updated_at string, first_published string, content string, "
    "departments array<struct<name string>>, offices array<struct<name string>>"
)
BOARD_RESPONSE = f"struct<jobs array<struct<id bigint, {JOB_ATTRIBUTES}>>>"

# Raw archive records.
SNAPSHOT = f"run_id string, company string, extracted_at string, data {BOARD_RESPONSE}"
LANDED_SNAPSHOT = f"{SNAPSHOT}, dt date, landed_at timestamp"
LOG_LINE = "run_id string, extracted_at string, logged_at string, slug string, status string, job_count bigint, error string"
MANIFEST = (
    "run_id string, extracted_at string, expected_companies bigint, status string, completed_at string, "
    "logged_companies bigint, failed_companies bigint"
)

# The six warehouse tables.
RUN_LOG = "run_id string, company_slug string, status string, job_count bigint, error string, run_started_at timestamp"
SIGHTINGS = (
    "run_id string, company_slug string, dt date, extracted_at timestamp, company_name string, absolute_url string, "
    "employment string, language string, job_id bigint, title string, location array<string>, updated_at timestamp, "
    "first_published timestamp, content_hash string, job_index int"
)
BODIES = "content_hash string, first_seen_dt date, content string, departments array<string>, offices array<string>"
TEXTS = (
    "content_hash string, first_seen_dt date, departments array<string>, offices array<string>, "
    "content_text string, content_char_count bigint, content_word_count bigint, body_digest bigint"
)
LIFECYCLE = "job_id bigint, company_slug string, first_seen date, last_seen date, is_closed boolean"
POSTINGS = (
    "job_id bigint, company_slug string, company_name string, title string, absolute_url string, employment string, "
    "language string, location array<string>, first_published timestamp, departments array<string>, "
    "offices array<string>, content_text string, content_word_count bigint, first_seen date, last_seen date, "
    "is_closed boolean, days_observed bigint, built_at timestamp"
)
