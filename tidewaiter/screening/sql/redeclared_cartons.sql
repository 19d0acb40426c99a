-- uses: accepted_lines
WITH valued AS (
    SELECT *, sum(declared_value) OVER (PARTITION BY waybill_no, carton_id, manifest_id) AS worth
    FROM accepted_lines
    WHERE waybill_no <> ''
)
SELECT
    waybill_no,
    carton_id,
    count(DISTINCT manifest_id) AS manifests,
    count(DISTINCT vat_no) AS importers,
    first(manifest_id ORDER BY received_at, manifest_id) AS first_manifest_id,
    last(manifest_id ORDER BY received_at, manifest_id) AS last_manifest_id,
    min(worth) AS min_value,
    max(worth) AS max_value
FROM valued
GROUP BY ALL
HAVING manifests > 1
