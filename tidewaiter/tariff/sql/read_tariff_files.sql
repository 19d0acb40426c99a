WITH lines AS (
    SELECT file_id, unnest(filled) AS line, generate_subscripts(filled, 1) - 1 AS row_no
    FROM (
        SELECT
            file_id,
            regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS every_line,
            [line FOR line IN every_line IF line <> ''] AS filled
        FROM tariff_files
    )
),
quoted AS (
    SELECT file_id, row_no, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1) AS fields
        FROM lines
    )
),
fields AS (
    SELECT * REPLACE (
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') AS field
    )
    FROM quoted
),
headers AS (
    SELECT file_id, replace(field, 'anti_dumping', 'anti-dumping') AS header, min(place) AS place
    FROM fields
    WHERE row_no = 0
    GROUP BY ALL
),
cells AS (
    SELECT
        file_id,
        row_no,
        left(regexp_replace(max(field) FILTER (header = 'hscode'), '\.0+$', ''), 10) AS digits,
        max(field) FILTER (header = 'Duty') AS duty,
        max(field) FILTER (header = 'import_euro_kg') AS price,
        max(field) FILTER (header = 'anti-dumping') AS anti_dumping,
        max(field) FILTER (header = 'description_hscode') AS description_en,
        max(field) FILTER (header = 'description_en_chinois') AS description_zh,
        max(field) FILTER (header = 'date_search') AS day,
        max(field) FILTER (header = 'lien') AS link
    FROM fields LEFT JOIN headers USING (file_id, place)
    WHERE row_no > 0
    GROUP BY ALL
)
SELECT
    file_id,
    row_no,
    CASE
        WHEN regexp_full_match(digits, '[0-9]+') THEN repeat('0', length(digits) % 2) || digits
    END AS hs_code,
    duty,
    CASE
        WHEN regexp_full_match(price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND abs(try_cast(price AS DOUBLE)) < 1e9
        THEN try_cast(price AS DECIMAL(18, 4))
    END AS import_eur_kg,
    anti_dumping,
    description_en,
    description_zh,
    if(regexp_full_match(day, '\d{4}-\d\d-\d\d'), try_cast(day AS DATE), NULL) AS date_search,
    link,
    CASE
        WHEN hs_code IS NULL THEN 'bad_code'
        WHEN price IS NOT NULL AND import_eur_kg IS NULL THEN 'bad_price'
        WHEN day IS NOT NULL AND date_search IS NULL THEN 'bad_date'
    END AS problem
FROM cells
