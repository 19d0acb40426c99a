-- uses: rated_lines
WITH rates AS (
    SELECT
        *,
        replace(duty, ' ', '') AS bare,
        if(regexp_full_match(bare, '[0-9]+(\.[0-9]+)?%'), try_cast(bare[:-2] AS DOUBLE) / 100, NULL)
            AS rate
    FROM rated_lines
)
SELECT
    manifest_id,
    vat_no,
    sum(if(rate IS NULL, 0, declared_value)) AS rated_value,
    sum(if(rate IS NULL, declared_value, 0)) AS unrated_value,
    coalesce(sum(rate * declared_value), 0) AS duty_eur,
    coalesce(sum(rate * shortfall), 0) AS extra_duty_eur
FROM rates
GROUP BY ALL
