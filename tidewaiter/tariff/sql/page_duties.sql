-- uses: tariff_page_fields, tariff_measures
WITH findings AS (
    SELECT
        page_id,
        first(rate ORDER BY section_pos, row_pos) FILTER (
            section = 'Tariff measures' AND measure_type = 'Third country duty' || repeat(' ', 10)
        ) AS duty,
        bool_or(area = 'CN - China  ') AS against_china
    FROM tariff_measures
    GROUP BY ALL
)
SELECT
    page_id,
    hs_code,
    fetched_at,
    duty,
    if(against_china, 'anti-dumping', '') AS anti_dumping,
    complete AND duty IS NOT NULL AS usable,
    row_number() OVER (PARTITION BY hs_code ORDER BY fetched_at DESC, page_id DESC) = 1 AS is_newest
FROM tariff_page_fields
JOIN (SELECT DISTINCT page_id, fetched_at FROM tariff_pages) USING (page_id)
LEFT JOIN findings USING (page_id)
