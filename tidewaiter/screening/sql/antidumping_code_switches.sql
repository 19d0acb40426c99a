-- uses: rated_lines
WITH traced AS (
    SELECT *, regexp_split_to_array(product_url, '[?#]')[1] AS product
    FROM rated_lines
    WHERE vat_no <> '' AND product_url LIKE 'http%'
)
SELECT
    manifest_id, line_no, vat_no, product, received_at,
    hs_code AS new_code,
    lag(hs_code) OVER history AS old_code,
    lag(received_at) OVER history AS old_received_at,
    bool_or(flagged IS true) OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        AS switched_back
FROM traced
WINDOW history AS (PARTITION BY vat_no, product ORDER BY received_at, manifest_id, line_no)
QUALIFY lag(flagged) OVER history AND flagged IS NOT true
