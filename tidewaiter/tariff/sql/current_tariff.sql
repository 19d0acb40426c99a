-- The last stored row of each valid code.
-- uses: cleaned_tariff
SELECT *, anti_dumping IS NOT DISTINCT FROM 'anti-dumping' AS flagged
FROM cleaned_tariff
WHERE hs_code IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY hs_code)
