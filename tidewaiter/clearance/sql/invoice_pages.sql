-- uses: weighed_lines
WITH filled AS (
    SELECT
        manifest_id,
        vat_no,
        (position - 1) // 1980 + 1 AS page,
        min(position) AS first_position,
        max(position) AS last_position,
        sum(declared_value) AS declared_value,
        sum(gross_kg)::DECIMAL(28, 3) AS gross_kg
    FROM weighed_lines
    GROUP BY ALL
)
SELECT
    manifest_id, vat_no, page,
    count(*) OVER (PARTITION BY manifest_id, vat_no) AS pages,
    first_position, last_position, declared_value, gross_kg,
    coalesce(sum(declared_value) OVER earlier, 0) AS carried_value,
    coalesce(sum(gross_kg) OVER earlier, 0)::DECIMAL(28, 3) AS carried_gross_kg
FROM filled
WINDOW earlier AS (
    PARTITION BY manifest_id, vat_no ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
