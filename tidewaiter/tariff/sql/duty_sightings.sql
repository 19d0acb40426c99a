-- The usable page that counts for each code and instant.
-- uses: page_duties
SELECT * FROM page_duties
WHERE usable
QUALIFY page_id = max(page_id) OVER (PARTITION BY hs_code, fetched_at)
