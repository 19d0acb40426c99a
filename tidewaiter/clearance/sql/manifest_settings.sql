WITH requests AS (
    SELECT * FROM manifest_params
    WHERE replace(job_option, ' ', '') = '2'
    QUALIFY row_number() OVER (
        PARTITION BY manifest_id ORDER BY entered_at DESC, request_id DESC
    ) = 1
),
book AS (
    SELECT * FROM senders QUALIFY row_no = min(row_no) OVER (PARTITION BY sender_code)
)
SELECT
    manifest_id, request_id, sender_code,
    if(
        regexp_full_match(eu_freight, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND abs(try_cast(eu_freight AS DOUBLE)) < 1e9,
        try_cast(eu_freight AS DOUBLE),
        1300
    ) AS eu_freight,
    sender_name, sender_address, sender_country, sender_street, sender_city,
    string_split(sender_postcode, '.')[1] AS sender_postcode
FROM (SELECT DISTINCT manifest_id FROM manifest_lines)
LEFT JOIN requests USING (manifest_id)
LEFT JOIN book USING (sender_code)
