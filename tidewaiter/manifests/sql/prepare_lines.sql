-- uses: weighed_lines
SELECT
    manifest_id, line_no, vat_no, position, carton_id, waybill_no, hs_code, name_en, name_zh,
    unit_price, quantity, gross_kg, declared_value, gross_share, unit_net_kg, net_kg, value_per_kg
FROM weighed_lines
