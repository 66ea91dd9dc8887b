-- uses: raw_jobs
-- Raw jobs with their split location, sorted name lists and content hash.
SELECT *, md5(concat(
    title, '||', regexp_replace(trim(content), '[ \t\n\f\r]+', ' ', 'g'), '||',
    list_aggregate(list_sort(location), 'string_agg', ','), '||',
    list_aggregate(departments, 'string_agg', ','), '||',
    list_aggregate(offices, 'string_agg', ','), '||', absolute_url
)) AS content_hash
FROM (
    SELECT * REPLACE (list_sort(departments) AS departments, list_sort(offices) AS offices),
        regexp_split_to_array(trim(location_name), '[ \t\n\f\r]*[|;][ \t\n\f\r]*') AS location
    FROM raw_jobs
)
