-- Every stored tariff row, with its code cleaned.
SELECT * EXCLUDE (digits) REPLACE (
    CASE
        WHEN NOT regexp_full_match(digits, '[0-9]+') THEN NULL
        WHEN length(digits) % 2 = 1 THEN '0' || digits
        ELSE digits
    END AS hs_code
)
FROM (SELECT *, left(regexp_replace(hs_code, '\.0+$', ''), 10) AS digits FROM tariff)
