-- uses: missing_codes, page_duties, translate_descriptions, import_benchmarks
SELECT
    hs_code, duty, import_eur_kg, anti_dumping, description_en, description_zh,
    DATE '2022-07-15' AS date_search,
    '' AS link
FROM missing_codes
JOIN page_duties USING (hs_code)
JOIN translate_descriptions USING (hs_code)
JOIN import_benchmarks USING (cn8)
WHERE is_newest AND usable AND description_zh IS NOT NULL AND status = 'ok'
