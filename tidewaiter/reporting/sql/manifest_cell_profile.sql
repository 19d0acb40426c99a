SELECT
    strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS month,
    field,
    count(*) AS line_count,
    count(*) - count(cell) AS null_cells,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_cells,
    count(*) FILTER (regexp_matches(cell, '[^ ]') AND (cell LIKE ' %' OR cell LIKE '% '))
        AS padded_cells,
    count(DISTINCT cell) AS distinct_values,
    max(length(cell))::INTEGER AS max_length
FROM (SELECT DISTINCT * FROM manifest_lines)
UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (manifest_id, line_no, received_at))))
GROUP BY ALL
