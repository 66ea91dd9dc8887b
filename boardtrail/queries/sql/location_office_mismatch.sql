-- uses: postings
SELECT company_slug, count(*) AS postings, count(*) FILTER (len(advertised) >= 2) AS multi_location,
    max(len(advertised)) AS max_locations, count(*) FILTER (advertised <> administered) AS mismatched,
    mismatched / count(*) AS mismatch_share
FROM (
    SELECT company_slug,
        list_sort(list_distinct([item FOR item IN coalesce(location, []) IF item <> ''])) AS advertised,
        list_sort(list_distinct([item FOR item IN coalesce(offices, []) IF item <> ''])) AS administered
    FROM postings
)
GROUP BY company_slug
