-- uses: entity_table
-- Every pattern and replacement from HTML to text, in order.
SELECT flatten([
    [['^\p{Zs}+|\p{Zs}+$', '']],
    entities,
    entities,
    [['(?s)<!--.*?-->', ' ']],
    [[format('(?is)<{0}\b.*?</{0}\s*>', name), ' ']
        FOR name IN ['script', 'style', 'iframe', 'noscript', 'video', 'audio']],
    [
        ['(?i)<li\b[^>]*>', e'\n- '], ['(?i)</li\s*>', ''], ['(?i)<br\s*/?>', e'\n'], ['(?i)<hr\b[^>]*>', e'\n'],
        ['(?i)</(td|th)\s*>', ' '],
        ['(?i)</(p|div|h[1-6]|tr|ul|ol|table|section|article|header|footer|blockquote)\s*>', e'\n\n'],
        ['<[^>]*>', '']
    ],
    entities,
    [
        ['[\x{A0}\x{2007}\x{202F}]', ' '], ['[\x{200B}-\x{200D}\x{FEFF}]', ''], ['[ \t\r\f\v]+', ' '],
        [' ?\n ?', e'\n'], ['\n\n+', e'\n\n'], ['^\p{Zs}+|\p{Zs}+$', '']
    ]
]) AS rules
FROM entity_table
