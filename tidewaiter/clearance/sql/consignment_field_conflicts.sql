-- uses: weighed_lines
WITH cells AS (
    UNPIVOT weighed_lines
    ON incoterm, incoterm_city, dest_country, regime, consignee, eori, street, postcode, city,
        country_code, country_name
    INTO NAME field VALUE cell
),
tallies AS (
    SELECT manifest_id, vat_no, field, cell, count(*) AS lines, min(position) = 1 AS printed
    FROM cells
    GROUP BY ALL
)
SELECT
    manifest_id, vat_no, field,
    count(*) AS distinct_values,
    max(cell) FILTER (printed) AS printed_value,
    (sum(lines) FILTER (NOT printed))::BIGINT AS differing_lines,
    first(cell ORDER BY lines DESC, cell) AS commonest_value
FROM tallies
GROUP BY ALL
HAVING count(*) > 1
