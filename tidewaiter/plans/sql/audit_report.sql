-- uses: audit_items, extend_tariff
SELECT
    * EXCLUDE (item_no, line_count, row_no, is_new),
    (value_per_kg - import_eur_kg)::DECIMAL(38, 4) AS price_gap,
    CASE WHEN price_gap < 0 THEN '有' WHEN price_gap >= 0 THEN '无' END AS risk
FROM audit_items LEFT JOIN extend_tariff USING (hs_code)
