-- uses: accepted_lines, missing_codes, enrich_missing_codes
SELECT
    manifest_id,
    hs_code,
    '未找到，人工核实' AS status,
    CASE
        WHEN usable IS NOT true THEN 'page'
        WHEN description_zh IS NULL THEN 'translation'
        ELSE 'statistics'
    END AS failed_step,
    count(*) AS line_count
FROM accepted_lines
SEMI JOIN missing_codes USING (hs_code)
ANTI JOIN enrich_missing_codes USING (hs_code)
LEFT JOIN (SELECT * FROM page_duties WHERE is_newest) USING (hs_code)
LEFT JOIN translate_descriptions USING (hs_code)
GROUP BY ALL
