-- uses: consignment_parties
WITH filed AS (
    SELECT
        manifest_id, vat_no, master_bill, house_bill,
        translate(
            regexp_replace(replace(vat_no, ' ', ''), '-[0-9][0-9]?$', ''),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS filing_vat_no,
        if(regexp_matches(replace(vat_no, ' ', ''), '-[0-9][0-9]?$'), 'split', 'spelling') AS reason
    FROM consignment_parties
)
SELECT *, count(*) OVER (PARTITION BY manifest_id, filing_vat_no) AS house_bills
FROM filed
QUALIFY filing_vat_no NOT IN ('', vat_no)
