-- The decoded entities in the order of one pass.
SELECT [
    ['&lt;', '<'], ['&gt;', '>'], ['&quot;', '"'], ['&#34;', '"'], ['&apos;', ''''], ['&#39;', ''''],
    ['&nbsp;', ' '], ['&#160;', ' '], ['&mdash;', '—'], ['&ndash;', '–'], ['&rsquo;', '’'], ['&lsquo;', '‘'],
    ['&ldquo;', '“'], ['&rdquo;', '”'], ['&hellip;', '…'], ['&bull;', '•'], ['&middot;', '·'], ['&trade;', '™'],
    ['&reg;', '®'], ['&copy;', '©'], ['&deg;', '°'], ['&amp;', '&']
] AS entities
