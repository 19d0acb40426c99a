-- uses: undervalued_items
SELECT
    manifest_id, hs_code, name_en, name_zh, risk,
    count(*) AS detail_rows,
    sum(import_eur_kg)::DOUBLE / count(*) AS mean_import_eur_kg,
    sum(value_per_kg)::DOUBLE / count(*) AS mean_value_per_kg,
    sum(price_gap)::DOUBLE / count(*) AS mean_price_gap
FROM undervalued_items
GROUP BY ALL
