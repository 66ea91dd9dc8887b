-- uses: raw_jobs, entity_table
SELECT
    md5(content) AS body_md5,
    list_reduce(
        entities || entities, lambda page, entity: [replace(page[1], entity[1], entity[2])], [content]
    )[1] AS html
FROM (SELECT content, (SELECT entities FROM entity_table) AS entities FROM raw_jobs GROUP BY content)
WHERE content IS NOT NULL
