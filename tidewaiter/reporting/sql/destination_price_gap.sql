-- uses: accepted_lines, import_benchmarks, trade_stat_rows
WITH declared AS (
    SELECT
        left(hs_code, 8) AS cn8,
        dest_country,
        sum(gross_kg)::DECIMAL(28, 3) AS gross_kg,
        sum(declared_value)::DOUBLE / sum(gross_kg)::DOUBLE AS declared_eur_kg
    FROM accepted_lines
    WHERE gross_kg > 0
    GROUP BY ALL
),
countries AS (
    SELECT
        cn8,
        country AS dest_country,
        sum(entry.import_value_eur)::DOUBLE / nullif(sum(entry.import_kg), 0)::DOUBLE
            AS country_eur_kg
    FROM trade_stat_rows AS entry JOIN import_benchmarks USING (response_id, cn8)
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT
    declared.*,
    import_eur_kg AS overall_eur_kg,
    country_eur_kg,
    declared_eur_kg / nullif(country_eur_kg, 0) AS price_ratio
FROM declared
LEFT JOIN import_benchmarks USING (cn8)
LEFT JOIN countries USING (cn8, dest_country)
