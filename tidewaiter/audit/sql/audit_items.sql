-- uses: weighed_lines
SELECT
    manifest_id,
    row_number() OVER (
        PARTITION BY manifest_id
        ORDER BY hs_code, waybill_no, value_per_kg NULLS FIRST, name_en, name_zh
    ) AS item_no,
    waybill_no, hs_code, value_per_kg, name_en, name_zh,
    count(*) AS line_count
FROM weighed_lines
GROUP BY manifest_id, waybill_no, hs_code, value_per_kg, name_en, name_zh
