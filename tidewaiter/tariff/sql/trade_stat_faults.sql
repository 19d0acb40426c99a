-- uses: stat_responses, trade_stat_rows, import_benchmarks
WITH bodies AS (
    SELECT DISTINCT
        response_id,
        cn8,
        NULL::INTEGER AS row_pos,
        NULL::VARCHAR AS country,
        CASE
            WHEN body IS NULL THEN 'no_body'
            WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN 'no_rows'
            ELSE 'no_json_object'
        END AS fault
    FROM trade_stats
    WHERE response_id IN (SELECT response_id FROM stat_responses WHERE entries IS NULL)
),
gaps AS (
    SELECT
        response_id,
        cn8,
        row_pos,
        country,
        CASE
            WHEN json_type(entries[row_pos + 1]) IS DISTINCT FROM 'OBJECT' THEN 'no_object'
            WHEN import_value_eur IS NULL AND import_kg IS NULL THEN 'no_figures'
            WHEN import_value_eur IS NULL THEN 'no_value'
            ELSE 'no_weight'
        END AS fault
    FROM trade_stat_rows JOIN stat_responses USING (response_id, cn8)
    WHERE import_value_eur IS NULL OR import_kg IS NULL
)
SELECT *, response_id IN (SELECT response_id FROM import_benchmarks) AS blocks_benchmark
FROM (FROM bodies UNION ALL FROM gaps)
