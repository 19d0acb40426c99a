-- uses: accepted_lines
WITH names AS (
    SELECT DISTINCT
        translate(trim(consignee, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS name
    FROM accepted_lines
),
trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (
        SELECT DISTINCT name, substr(name, unnest(range(1, length(name) - 1)), 3) AS trigram
        FROM names
    )
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams AS a JOIN trigrams AS b ON a.trigram = b.trigram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
