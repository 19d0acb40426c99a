-- uses: page_elements
WITH sections AS (
    SELECT
        page_id,
        row_number() OVER (PARTITION BY page_id ORDER BY place) - 1 AS section_pos,
        string_split(text, chr(10)) AS lines
    FROM page_elements
    WHERE tag = 'div' AND 'meas-header' IN classes
),
measures AS (
    SELECT *, unnest(range(20, len(lines) - 18, 20)) AS start FROM sections
)
SELECT
    page_id,
    hs_code,
    section_pos::INTEGER AS section_pos,
    (start // 20 - 1)::INTEGER AS row_pos,
    lines[1] AS section,
    lines[start] || '  ' || lines[start + 1] AS area,
    lines[start + 2] || '  ' || lines[start + 3] AS measure_type,
    lines[start + 4] || '  ' || lines[start + 5] AS rate
FROM measures JOIN (SELECT DISTINCT page_id, hs_code FROM tariff_pages) USING (page_id)
