SELECT page_id AS key, html AS markup FROM pages
