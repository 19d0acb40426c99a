-- uses: consignment_parties, consignment_totals, freight_allocation
SELECT
    manifest_id, vat_no, house_no,
    line_count, cartons, declared_value, gross_kg, net_kg, freight_eur
FROM consignment_totals
JOIN consignment_parties USING (manifest_id, vat_no)
JOIN freight_allocation USING (manifest_id, vat_no, gross_kg)
