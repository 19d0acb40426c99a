-- uses: duty_sightings
WITH stretches AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY hs_code ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY hs_code, duty, anti_dumping ORDER BY fetched_at)
            AS stretch
    FROM duty_sightings
),
periods AS (
    SELECT hs_code, duty, anti_dumping, stretch, min(fetched_at) AS valid_from, count(*) AS pages
    FROM stretches
    GROUP BY ALL
)
SELECT
    hs_code,
    row_number() OVER in_order AS version,
    duty,
    anti_dumping,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    pages
FROM periods
WINDOW in_order AS (PARTITION BY hs_code ORDER BY valid_from)
