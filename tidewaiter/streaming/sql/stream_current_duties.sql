-- uses: page_duties, tariff_page_fields
SELECT hs_code, page_id, fetched_at, duty, anti_dumping, description_en
FROM page_duties JOIN tariff_page_fields USING (page_id, hs_code)
WHERE usable
QUALIFY row_number() OVER (PARTITION BY hs_code ORDER BY fetched_at DESC, page_id DESC) = 1
