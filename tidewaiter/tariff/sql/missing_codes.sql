-- uses: accepted_lines, cleaned_tariff
SELECT
    hs_code,
    left(hs_code, 8) AS cn8,
    count(*) AS line_count,
    count(DISTINCT manifest_id) AS manifests,
    min(received_at) AS first_seen
FROM accepted_lines ANTI JOIN cleaned_tariff USING (hs_code)
GROUP BY ALL
