-- uses: dated_lines
WITH days AS (
    SELECT vat_no, hs_code, day, sum(declared_value) AS euros, sum(gross_kg) AS kilograms
    FROM dated_lines
    WHERE vat_no <> '' AND declared_value > 0 AND gross_kg > 0
    GROUP BY ALL
)
SELECT
    today.vat_no,
    today.hs_code,
    today.day,
    today.euros::DOUBLE / today.kilograms::DOUBLE AS day_eur_kg,
    sum(past.euros)::DOUBLE / sum(past.kilograms)::DOUBLE AS trailing_eur_kg,
    count(past.day) AS trailing_days,
    coalesce(2 * today.euros * sum(past.kilograms) < sum(past.euros) * today.kilograms, false)
        AS dropped
FROM days AS today
LEFT JOIN days AS past
    ON past.vat_no = today.vat_no
    AND past.hs_code = today.hs_code
    AND past.day BETWEEN today.day - 30 AND today.day - 1
GROUP BY today.vat_no, today.hs_code, today.day, today.euros, today.kilograms
