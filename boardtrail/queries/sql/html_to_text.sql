-- uses: plain_text, page_markup as body_markup
SELECT key AS page_id, text FROM plain_text
