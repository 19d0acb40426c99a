-- uses: current_tariff, page_duties, import_benchmarks
SELECT
    hs_code,
    stored.duty AS stored_duty,
    page.duty AS page_duty,
    stored.import_eur_kg AS stored_eur_kg,
    fresh.import_eur_kg AS fresh_eur_kg,
    coalesce(trim(stored.duty, ' ') <> trim(page.duty, ' '), true) AS duty_changed,
    stored.flagged <> (page.anti_dumping = 'anti-dumping') AS flag_changed,
    fresh_eur_kg IS NOT NULL
        AND coalesce(abs(fresh_eur_kg - stored_eur_kg) > 0.1 * abs(stored_eur_kg), true)
        AS benchmark_changed
FROM current_tariff AS stored
JOIN page_duties AS page USING (hs_code)
LEFT JOIN import_benchmarks AS fresh ON cn8 = left(hs_code, 8)
WHERE is_newest AND usable
