-- Accepted lines with all their columns and all that is derived from them.
-- uses: accepted_lines
WITH shares AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY manifest_id, vat_no ORDER BY carton_id, line_no)
            AS position,
        gross_kg::DOUBLE / nullif(sum(gross_kg) OVER manifest, 0)::DOUBLE AS gross_share,
        count(DISTINCT carton_id) OVER manifest AS tare_kg
    FROM accepted_lines
    WINDOW manifest AS (PARTITION BY manifest_id)
),
unrounded AS (
    SELECT
        *,
        (gross_kg::DOUBLE - tare_kg * gross_share) / nullif(quantity, 0) - 0.005::DOUBLE AS piece,
        declared_value::DOUBLE / nullif(gross_kg, 0)::DOUBLE AS price
    FROM shares
)
SELECT
    * EXCLUDE (tare_kg, piece, price),
    (round_even(piece * 100, 0) / 100)::DECIMAL(28, 2) AS unit_net_kg,
    (round_even(round_even(piece * 100, 0) / 100 * quantity * 100, 0) / 100)::DECIMAL(28, 2)
        AS net_kg,
    (round_even(price * 100, 0) / 100)::DECIMAL(28, 2) AS value_per_kg
FROM unrounded
