-- uses: weighed_lines, manifest_totals, freight_allocation
WITH by_carton AS (
    SELECT
        manifest_id,
        count(DISTINCT vat_no) AS importers,
        count(*) FILTER (coalesce(net_kg, 0) <= 0) AS bad_lines
    FROM weighed_lines
    GROUP BY manifest_id, carton_id
),
by_manifest AS (
    SELECT
        manifest_id,
        sum(importers)::BIGINT AS house_cartons,
        count(*) FILTER (importers > 1) AS shared_cartons,
        sum(bad_lines)::BIGINT AS bad_net_lines
    FROM by_carton
    GROUP BY ALL
),
freight AS (
    SELECT manifest_id, eu_freight, coalesce(sum(freight_eur), 0)::BIGINT AS allocated_freight
    FROM freight_allocation
    GROUP BY ALL
)
SELECT
    manifest_id, cartons, house_cartons, shared_cartons,
    (gross_kg - net_kg - cartons)::DECIMAL(28, 3) AS unexplained_kg,
    bad_net_lines, allocated_freight,
    eu_freight - allocated_freight AS freight_remainder
FROM manifest_totals JOIN by_manifest USING (manifest_id) JOIN freight USING (manifest_id)
