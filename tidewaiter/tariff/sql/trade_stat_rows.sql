-- uses: stat_responses
WITH entries AS (
    SELECT response_id, cn8, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM stat_responses
),
figures AS (
    SELECT
        *,
        [
            CASE
                WHEN regexp_full_match(n, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND abs(try_cast(n AS DOUBLE)) < 1e9
                THEN (try_cast(n AS DECIMAL(30, 15)) * 1000)::DECIMAL(18, 3)
            END
            FOR n IN [
                (entry ->> '$.samples."2021".importValue'),
                (entry ->> '$.samples."2021".importQuantity')
            ]
        ] AS scaled
    FROM entries
)
SELECT
    response_id,
    (place - 1)::INTEGER AS row_pos,
    cn8,
    entry ->> '$.country' AS country,
    scaled[1] AS import_value_eur,
    scaled[2] AS import_kg
FROM figures
