-- uses: audit_report, hs_summary
WITH requests AS (
    SELECT
        *,
        CASE replace(job_option, ' ', '') WHEN '1' THEN 'audit' WHEN '2' THEN 'clearance' END
            AS job,
        row_number() OVER (
            PARTITION BY manifest_id, job ORDER BY entered_at DESC, request_id DESC
        ) AS age
    FROM manifest_params
),
output AS (
    SELECT manifest_id, 'audit' AS job, count(*) AS written FROM audit_report GROUP BY ALL
    UNION ALL
    SELECT manifest_id, 'clearance', count(*) FROM hs_summary WHERE NOT is_total GROUP BY ALL
)
SELECT
    request_id,
    manifest_id,
    job,
    CASE
        WHEN job IS NULL THEN 'bad_option'
        WHEN age > 1 THEN 'superseded'
        WHEN written IS NULL THEN 'no_lines'
        ELSE 'done'
    END AS status,
    if(status = 'done', written, NULL) AS output_rows
FROM requests LEFT JOIN output USING (manifest_id, job)
