-- Weighed lines beside the current tariff row of their code.
-- uses: weighed_lines, current_tariff
SELECT
    *,
    value_per_kg < import_eur_kg AS undervalued,
    greatest(import_eur_kg::DECIMAL(28, 4) * gross_kg - declared_value, 0) AS shortfall
FROM weighed_lines LEFT JOIN current_tariff USING (hs_code)
