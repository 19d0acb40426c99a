-- uses: manifest_totals, manifest_settings, rejected_lines
WITH received AS (
    SELECT manifest_id, count(DISTINCT line_no) AS received_lines FROM manifest_lines GROUP BY ALL
),
set_aside AS (SELECT manifest_id, count(*) AS rejected FROM rejected_lines GROUP BY ALL),
with_fee AS (
    SELECT request_id, true AS has_fee FROM manifest_params
    WHERE regexp_full_match(eu_freight, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND abs(try_cast(eu_freight AS DOUBLE)) < 1e9
)
SELECT
    manifest_id, master_bill, received_lines,
    coalesce(line_count, 0) AS invoiced_lines,
    coalesce(rejected, 0) AS rejected_lines,
    coalesce(consignments, 0) AS consignments,
    coalesce(cartons, 0) AS cartons,
    coalesce(gross_kg, 0) AS gross_kg,
    coalesce(over_limit, false) AS over_limit,
    sender_code, sender_name, sender_address,
    CASE
        WHEN request_id IS NULL THEN 'no_request'
        WHEN sender_code IS NULL THEN 'no_code'
        WHEN (sender_code IN (SELECT sender_code FROM senders)) IS NOT TRUE THEN 'unknown'
        WHEN coalesce(sender_name, '') = '' THEN 'no_name'
        ELSE 'ok'
    END AS sender_status,
    eu_freight,
    has_fee IS NULL AS freight_defaulted
FROM manifest_settings
JOIN received USING (manifest_id)
LEFT JOIN manifest_totals USING (manifest_id)
LEFT JOIN set_aside USING (manifest_id)
LEFT JOIN with_fee USING (request_id)
