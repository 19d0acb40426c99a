WITH contents AS (
    SELECT
        manifest_id,
        min(received_at) AS first_at,
        count(*) AS line_count,
        list_sort(list(list_value(*COLUMNS(* EXCLUDE (manifest_id, line_no, received_at)))))
            AS content
    FROM (SELECT DISTINCT * FROM manifest_lines)
    GROUP BY manifest_id
)
SELECT
    manifest_id,
    first_value(manifest_id) OVER (PARTITION BY content ORDER BY first_at, manifest_id)
        AS original_manifest_id,
    line_count,
    count(*) OVER (PARTITION BY content) AS group_size
FROM contents
QUALIFY manifest_id <> original_manifest_id
