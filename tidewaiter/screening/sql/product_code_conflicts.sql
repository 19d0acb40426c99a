-- uses: accepted_lines
WITH uses AS (
    SELECT
        regexp_split_to_array(product_url, '[?#]')[1] AS product,
        hs_code,
        count(*) AS line_count,
        count(DISTINCT vat_no) AS importers
    FROM accepted_lines
    WHERE product_url LIKE 'http%'
    GROUP BY ALL
)
SELECT
    *,
    first_value(hs_code) OVER (PARTITION BY product ORDER BY line_count DESC, hs_code)
        AS usual_code,
    left(hs_code, 4) = left(usual_code, 4) AS same_heading
FROM uses
QUALIFY count(*) OVER (PARTITION BY product) > 1
