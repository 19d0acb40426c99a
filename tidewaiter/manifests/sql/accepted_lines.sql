-- uses: judged_lines
WITH filled AS (
    SELECT
        manifest_id,
        line_no,
        received_at,
        coalesce(COLUMNS(* EXCLUDE (manifest_id, line_no, received_at, reject_reason)), '')
    FROM judged_lines
    WHERE reject_reason IS NULL
),
typed AS (
    SELECT * EXCLUDE (clean_code) REPLACE (
        try_cast(unit_price AS DECIMAL(18, 4)) AS unit_price,
        trunc(try_cast(quantity AS DOUBLE))::BIGINT AS quantity,
        try_cast(gross_kg AS DECIMAL(18, 3)) AS gross_kg,
        split_part(tracking_no, '.', 1) AS tracking_no,
        clean_code AS hs_code,
        split_part(postcode, '.', 1) AS postcode
    )
    FROM filled
)
SELECT *, (unit_price::DECIMAL(28, 4) * quantity)::DECIMAL(28, 4) AS declared_value
FROM typed
