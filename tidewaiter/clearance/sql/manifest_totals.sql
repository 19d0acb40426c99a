-- uses: weighed_lines
SELECT
    manifest_id,
    string_agg(DISTINCT master_bill, ', ' ORDER BY master_bill) AS master_bill,
    count(DISTINCT vat_no) AS consignments,
    count(DISTINCT carton_id) AS cartons,
    count(*) AS line_count,
    sum(gross_kg)::DECIMAL(28, 3) AS gross_kg,
    coalesce(sum(net_kg), 0) AS net_kg,
    sum(declared_value) AS declared_value,
    count(*) >= 1980 AS over_limit
FROM weighed_lines
GROUP BY ALL
