-- uses: rated_lines
SELECT
    translate(
        regexp_replace(replace(vat_no, ' ', ''), '-[0-9][0-9]?$', ''),
        'abcdefghijklmnopqrstuvwxyz',
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS importer,
    count(DISTINCT manifest_id) AS manifests,
    count(DISTINCT hs_code) AS codes,
    count(*) AS line_count,
    sum(declared_value) AS declared_value,
    count(undervalued) AS judged_lines,
    count(*) FILTER (undervalued) AS undervalued_lines,
    avg(undervalued::INTEGER) AS undervalued_share,
    sum(if(flagged, declared_value, 0)) AS antidumping_value,
    count(*) FILTER (row_no IS NULL) AS unlisted_lines
FROM rated_lines
WHERE importer <> ''
GROUP BY ALL
