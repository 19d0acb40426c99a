-- uses: weighed_lines, manifest_totals
WITH first_lines AS (
    SELECT
        * EXCLUDE (master_bill),
        row_number() OVER (PARTITION BY manifest_id ORDER BY vat_no) AS house_no
    FROM weighed_lines
    WHERE position = 1
)
SELECT
    manifest_id, vat_no, house_no, master_bill,
    master_bill || '-HBL-' || house_no AS house_bill,
    incoterm, incoterm_city, dest_country, regime, consignee, eori, street, postcode, city,
    country_code, country_name,
    street || ' ,' || postcode || ' ,' || city || ' ,' || country_name AS full_address
FROM first_lines JOIN manifest_totals USING (manifest_id)
