-- uses: stat_responses, trade_stat_rows
WITH newest AS (
    SELECT * FROM stat_responses
    QUALIFY row_number() OVER (PARTITION BY cn8 ORDER BY fetched_at DESC, response_id DESC) = 1
),
totals AS (
    SELECT
        response_id,
        bool_or(import_value_eur IS NULL OR import_kg IS NULL) AS has_gaps,
        sum(import_value_eur) AS euros,
        sum(import_kg) AS kilograms
    FROM trade_stat_rows
    GROUP BY ALL
)
SELECT
    cn8,
    response_id,
    CASE WHEN entries IS NULL THEN 'malformed' WHEN has_gaps THEN 'incomplete' ELSE 'ok' END
        AS status,
    if(status = 'ok', coalesce(euros, 0), NULL)::DECIMAL(28, 3) AS import_value_eur,
    if(status = 'ok', coalesce(kilograms, 0), NULL)::DECIMAL(28, 3) AS import_kg,
    if(
        import_kg = 0, 0, round_even(import_value_eur::DOUBLE / import_kg::DOUBLE * 100, 0) / 100
    )::DECIMAL(18, 4) AS import_eur_kg
FROM newest LEFT JOIN totals USING (response_id)
