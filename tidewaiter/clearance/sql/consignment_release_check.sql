-- uses: weighed_lines, audit_report, unresolved_codes, consignment_parties, manifest_settings
WITH judged AS (
    SELECT
        line.manifest_id, line.line_no, line.vat_no, line.hs_code, line.net_kg,
        bool_or(finding.risk = '有') AS undervalued,
        bool_or(finding.anti_dumping = 'anti-dumping') AS flagged
    FROM weighed_lines AS line
    JOIN audit_report AS finding
        ON finding.manifest_id = line.manifest_id
        AND finding.waybill_no = line.waybill_no
        AND finding.hs_code = line.hs_code
        AND finding.value_per_kg IS NOT DISTINCT FROM line.value_per_kg
        AND finding.name_en = line.name_en
        AND finding.name_zh = line.name_zh
    GROUP BY ALL
),
counted AS (
    SELECT
        manifest_id,
        vat_no,
        count(*) AS line_count,
        count(*) FILTER (undervalued) AS undervalued_lines,
        count(*) FILTER (flagged) AS antidumping_lines,
        count(failed_step) AS unresolved_lines,
        count(*) FILTER (coalesce(net_kg, 0) <= 0) AS bad_net_lines
    FROM judged LEFT JOIN unresolved_codes USING (manifest_id, hs_code)
    GROUP BY ALL
)
SELECT
    counted.*,
    '' NOT IN (vat_no, consignee, eori, coalesce(sender_name, '')) AS parties_complete,
    parties_complete
        AND undervalued_lines + antidumping_lines + unresolved_lines + bad_net_lines = 0 AS ready
FROM counted
JOIN consignment_parties USING (manifest_id, vat_no)
JOIN manifest_settings USING (manifest_id)
