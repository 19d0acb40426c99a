-- uses: page_elements
WITH firsts AS (
    SELECT
        page_id,
        arg_min(text, place) FILTER (tag = 'span' AND 'smaller-title' IN classes) AS code,
        arg_min(text, place) FILTER (tag = 'ul' AND 'nostyle' IN classes) AS description,
        arg_min(text, place) FILTER (tag = 'table' AND 'table-nopadding' IN classes) AS notes,
        arg_min(text, place) FILTER (
            tag = 'table' AND classes @> ['table-nopadding', 'bottom-aligned']
        ) AS unit,
        count(*) FILTER (tag = 'div' AND 'meas-header' IN classes) AS found
    FROM page_elements
    GROUP BY ALL
)
SELECT
    page_id,
    hs_code,
    replace(code, ' ', '') AS page_code,
    replace(replace(description, chr(10), ''), repeat(' ', 35), ' /') AS description_en,
    replace(trim(replace(notes, chr(10), '')), 'Footnotes:', '') AS footnotes,
    replace(trim(replace(unit, chr(10), '')), 'Supplementary unit:', '') AS supplementary_unit,
    coalesce(found, 0)::INTEGER AS sections,
    code || description || notes || unit IS NOT NULL AS complete
FROM (SELECT DISTINCT page_id, hs_code FROM tariff_pages) LEFT JOIN firsts USING (page_id)
