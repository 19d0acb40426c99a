-- uses: accepted_lines
SELECT
    translate(
        regexp_replace(trim(name_en, ' '), ' +', ' ', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS product,
    count(*) AS estimated_lines,
    sum(count(*)) OVER ()::BIGINT AS total_lines
FROM accepted_lines
WHERE product <> ''
GROUP BY product
QUALIFY estimated_lines >= 0.002 * total_lines
