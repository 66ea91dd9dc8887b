-- uses: list_entries
SELECT DISTINCT list_id, slug FROM list_entries WHERE flag = 'true'
