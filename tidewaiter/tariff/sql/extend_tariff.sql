-- uses: cleaned_tariff, enrich_missing_codes
SELECT *, false AS is_new FROM cleaned_tariff
UNION ALL BY NAME
SELECT *, true AS is_new FROM enrich_missing_codes
