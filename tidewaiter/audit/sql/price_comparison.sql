-- uses: audit_report
SELECT
    manifest_id, hs_code, description_zh, name_zh,
    sum(import_eur_kg)::DOUBLE / count(import_eur_kg) AS mean_import_eur_kg,
    sum(value_per_kg)::DOUBLE / count(value_per_kg) AS mean_value_per_kg
FROM audit_report
WHERE description_zh IS NOT NULL
GROUP BY ALL
HAVING mean_import_eur_kg IS NOT NULL OR mean_value_per_kg IS NOT NULL
