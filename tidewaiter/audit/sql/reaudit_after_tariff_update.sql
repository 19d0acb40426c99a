-- uses: audit_items, current_tariff, upsert_tariff
SELECT
    manifest_id, item_no, hs_code, value_per_kg,
    before.import_eur_kg AS old_eur_kg,
    after.import_eur_kg AS new_eur_kg,
    CASE value_per_kg < old_eur_kg WHEN true THEN '有' WHEN false THEN '无' END AS old_risk,
    CASE value_per_kg < new_eur_kg WHEN true THEN '有' WHEN false THEN '无' END AS new_risk,
    before.anti_dumping IS NOT DISTINCT FROM 'anti-dumping' AS old_antidumping,
    after.anti_dumping IS NOT DISTINCT FROM 'anti-dumping' AS new_antidumping
FROM audit_items
LEFT JOIN current_tariff AS before USING (hs_code)
LEFT JOIN upsert_tariff AS after USING (hs_code)
WHERE old_risk IS DISTINCT FROM new_risk OR old_antidumping <> new_antidumping
