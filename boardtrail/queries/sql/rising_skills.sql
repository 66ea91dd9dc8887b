-- uses: skill_demand_weekly
SELECT job_role,
    (row_number() OVER (PARTITION BY job_role ORDER BY round(gain, 13) DESC, skill_id))::INTEGER AS gain_rank,
    skill_id, skill_name, first_share, last_share, gain
FROM (
    SELECT job_role, skill_id, skill_name, coalesce(max(share) FILTER (week_start = first_week), 0) AS first_share,
        coalesce(max(share) FILTER (week_start = last_week), 0) AS last_share, last_share - first_share AS gain
    FROM skill_demand_weekly
    JOIN (
        SELECT job_role, min(week_start) AS first_week, max(week_start) AS last_week
        FROM skill_demand_weekly
        GROUP BY job_role
    ) USING (job_role)
    GROUP BY job_role, skill_id, skill_name
)
WHERE gain > 0
QUALIFY gain_rank <= 10
