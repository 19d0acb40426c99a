-- uses: weighed_lines
WITH centred AS (
    SELECT
        manifest_id, line_no, hs_code, value_per_kg,
        median(value_per_kg::DECIMAL(28, 4)) OVER peers AS median_value
    FROM weighed_lines
    WHERE value_per_kg IS NOT NULL
    WINDOW peers AS (PARTITION BY hs_code)
    QUALIFY count(*) OVER peers >= 20
)
SELECT
    *,
    median(abs(value_per_kg - median_value)::DECIMAL(28, 4)) OVER (PARTITION BY hs_code)
        AS median_deviation,
    if(value_per_kg < median_value, 'low', 'high') AS direction
FROM centred
QUALIFY median_deviation > 0 AND abs(value_per_kg - median_value) > 5 * median_deviation
