-- uses: rated_lines
WITH waybills AS (
    SELECT
        manifest_id,
        waybill_no,
        strftime(make_timestamp(epoch_us(min(received_at))), '%Y-%m') AS month,
        round(sum(shortfall), 2)::DECIMAL(38, 2) AS shortfall_eur,
        sum(declared_value) AS declared_value
    FROM rated_lines
    WHERE waybill_no <> ''
    GROUP BY ALL
)
SELECT
    month,
    row_number() OVER (
        PARTITION BY month ORDER BY shortfall_eur DESC, manifest_id, waybill_no
    )::INTEGER AS place,
    * EXCLUDE (month)
FROM waybills
WHERE shortfall_eur > 0
QUALIFY place <= 20
