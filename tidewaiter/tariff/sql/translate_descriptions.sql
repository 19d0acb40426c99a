-- uses: tariff_page_fields, page_duties
SELECT hs_code, description_en, translation_id, segments[1].dst AS description_zh
FROM tariff_page_fields
JOIN page_duties USING (page_id, hs_code)
LEFT JOIN translations ON text_en = description_en
WHERE is_newest AND description_en IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hs_code ORDER BY translation_id DESC) = 1
