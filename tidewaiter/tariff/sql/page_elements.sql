-- The span, ul, table and div elements with a class on each page, and their texts.
-- Only the entities that the tariff site uses are decoded.
WITH pieces AS (
    SELECT page_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT
            page_id,
            regexp_replace(html, '(?s)<!--.*?-->', '', 'g') AS markup,
            regexp_replace(markup, '(</?(?:span|ul|table|div)\b)', chr(1) || '\1', 'g') AS marked,
            string_split(marked, chr(1)) AS pieces
        FROM (SELECT DISTINCT * FROM tariff_pages)
    )
),
tags AS (
    SELECT
        *,
        regexp_extract(piece, '^</?([a-z]+)', 1) AS tag,
        regexp_extract(piece, '^<[a-z]+[^>]* class="([^"]*)"', 1) AS class,
        sum(if(piece LIKE '</%', -1, 1)) OVER (PARTITION BY page_id, tag ORDER BY place) AS depth
    FROM pieces
),
spans AS (
    SELECT opening.page_id, opening.place, opening.tag, opening.class, min(closing.place) AS stop
    FROM tags AS opening
    LEFT JOIN tags AS closing
        ON closing.page_id = opening.page_id
        AND closing.tag = opening.tag
        AND closing.depth = opening.depth - 1
        AND closing.place > opening.place
    WHERE opening.class <> ''
    GROUP BY ALL
)
SELECT
    spans.page_id,
    spans.place,
    tag,
    string_split(class, ' ') AS classes,
    regexp_replace(string_agg(piece, '' ORDER BY pieces.place), '<[^>]*>', '', 'g')
        .replace('&nbsp;', chr(160))
        .replace('&#178;', '²')
        .replace('&lt;', '<')
        .replace('&gt;', '>')
        .replace('&amp;', '&') AS text
FROM spans
JOIN pieces
    ON pieces.page_id = spans.page_id
    AND pieces.place >= spans.place
    AND pieces.place < coalesce(stop, 1e18)
GROUP BY spans.page_id, spans.place, tag, class
