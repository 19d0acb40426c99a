-- uses: dated_lines, manifest_totals, manifest_settings, freight_allocation
WITH months AS (
    SELECT
        sender_code,
        month,
        sender_name,
        count(*) AS manifests,
        sum(consignments)::BIGINT AS consignments,
        sum(cartons)::BIGINT AS cartons,
        sum(gross_kg)::DECIMAL(28, 3) AS gross_kg,
        sum(declared_value) AS declared_value,
        coalesce(sum(freight), 0)::BIGINT AS freight_eur
    FROM manifest_totals
    JOIN manifest_settings USING (manifest_id)
    JOIN (SELECT manifest_id, min(month) AS month FROM dated_lines GROUP BY ALL) USING (manifest_id)
    JOIN (SELECT manifest_id, sum(freight_eur) AS freight FROM freight_allocation GROUP BY ALL)
        USING (manifest_id)
    WHERE sender_code IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(freight_eur) OVER (PARTITION BY sender_code ORDER BY month)::BIGINT AS freight_to_date
FROM months
