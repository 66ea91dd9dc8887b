-- uses: body_markup, text_rules
SELECT key, list_reduce(rules, lambda page, rule: [regexp_replace(page[1], rule[1], rule[2], 'g')], [markup])[1] AS text
FROM (SELECT *, (SELECT rules FROM text_rules) AS rules FROM body_markup)
