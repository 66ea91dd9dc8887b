-- uses: postings, titles
WITH RECURSIVE vacancies AS (
    SELECT job_id, company_slug, nullif(normal_title, '') AS title, first_seen, last_seen, is_closed
    FROM postings LEFT JOIN titles USING (title)
), linked AS (
    SELECT DISTINCT ON (this.job_id) this.*, earlier.job_id AS predecessor_id
    FROM vacancies AS this
    LEFT JOIN vacancies AS earlier ON earlier.company_slug = this.company_slug AND earlier.title = this.title
        AND earlier.is_closed AND this.first_seen - earlier.last_seen BETWEEN 1 AND 14
    ORDER BY this.job_id, earlier.last_seen DESC, earlier.job_id DESC
), chains AS (
    SELECT job_id, job_id AS root_id, 0::BIGINT AS reposts, first_seen AS began FROM linked WHERE predecessor_id IS NULL
    UNION ALL
    SELECT linked.job_id, root_id, reposts + 1, began FROM chains JOIN linked ON predecessor_id = chains.job_id
)
SELECT job_id, predecessor_id, root_id, reposts, last_seen - began + 1 AS chain_days FROM linked JOIN chains
    USING (job_id)
