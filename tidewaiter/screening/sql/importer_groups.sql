-- uses: accepted_lines
WITH RECURSIVE links AS (
    SELECT vat_no, [eori] AS link FROM accepted_lines WHERE '' NOT IN (vat_no, eori)
    UNION
    SELECT vat_no, [street, postcode, country_code] FROM accepted_lines
    WHERE '' NOT IN (vat_no, street, postcode, country_code)
),
neighbours AS (
    SELECT DISTINCT a.vat_no AS reached, b.vat_no AS further
    FROM links AS a JOIN links AS b USING (link)
),
reach AS (
    SELECT vat_no, vat_no AS reached FROM accepted_lines WHERE vat_no <> ''
    UNION
    SELECT vat_no, further FROM reach JOIN neighbours USING (reached)
)
SELECT vat_no, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY ALL
