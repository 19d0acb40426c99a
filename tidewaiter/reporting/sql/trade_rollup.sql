-- uses: dated_lines
WITH levelled AS (
    SELECT *, unnest([0, 2, 4, 6, 8, 10]) AS code_level FROM dated_lines
)
SELECT
    coalesce(month, 'ALL') AS month,
    dest_country IS NULL AS all_countries,
    coalesce(dest_country, '') AS dest_country,
    code_level,
    left(hs_code, code_level) AS code_prefix,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS quantity,
    sum(declared_value) AS declared_value,
    sum(gross_kg)::DECIMAL(28, 3) AS gross_kg,
    count(DISTINCT nullif(vat_no, '')) AS importers
FROM levelled
GROUP BY CUBE (levelled.month, levelled.dest_country), code_level, code_prefix
