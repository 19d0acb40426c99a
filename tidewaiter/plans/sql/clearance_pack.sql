-- uses: consignment_totals
WITH listed AS (
    SELECT
        *,
        unnest([
            'invoice_headers', 'invoice_lines', 'packing_list', 'hs_summary', 'declaration_items',
            'bill_summary'
        ]) AS document,
        unnest([1, line_count, line_count, hs_count, hs_count, 1]) AS row_count
    FROM consignment_totals
)
SELECT
    manifest_id,
    vat_no,
    document,
    row_count,
    if(document = 'invoice_headers', NULL, gross_kg) AS gross_kg,
    if(document = 'invoice_headers', NULL, net_kg) AS net_kg
FROM listed
