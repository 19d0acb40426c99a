-- Every raw line once, with its cleaned code and the first reason to reject it, if any.
WITH cells AS (
    SELECT DISTINCT
        *,
        left(regexp_replace(hs_code, '\.0+$', ''), 10) AS digits,
        [
            coalesce(
                regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND abs(try_cast(cell AS DOUBLE)) < 1e9,
                false
            )
            FOR cell IN [unit_price, quantity, gross_kg]
        ] AS is_number
    FROM manifest_lines
)
SELECT
    * EXCLUDE (digits, is_number),
    if(length(digits) % 2 = 1, '0' || digits, digits) AS clean_code,
    CASE
        WHEN coalesce(carton_id, '') = '' THEN 'no_carton'
        WHEN NOT is_number[1] THEN 'bad_price'
        WHEN NOT is_number[2] THEN 'bad_quantity'
        WHEN NOT is_number[3] THEN 'bad_weight'
        WHEN NOT coalesce(regexp_full_match(digits, '[0-9]+'), false) THEN 'bad_code'
    END AS reject_reason
FROM cells
