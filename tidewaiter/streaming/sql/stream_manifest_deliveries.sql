WITH gaps AS (
    SELECT
        *,
        epoch_us(received_at)
            - lag(epoch_us(received_at)) OVER (PARTITION BY manifest_id ORDER BY received_at) AS gap
    FROM (SELECT DISTINCT manifest_id, line_no, received_at FROM manifest_lines)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > 30 * 60 * 1e6) OVER (PARTITION BY manifest_id ORDER BY received_at)
            AS delivery
    FROM gaps
)
SELECT
    manifest_id,
    min(received_at) AS first_at,
    max(received_at) AS last_at,
    count(*) AS line_count,
    delivery > 0 AS is_addition
FROM numbered
GROUP BY manifest_id, delivery
