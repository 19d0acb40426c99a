SELECT page_id, hs_code, page.fetched_at, response_id, response.fetched_at AS responded_at
FROM tariff_pages AS page
LEFT JOIN trade_stats AS response
    ON cn8 = left(hs_code, 8)
    AND epoch_us(response.fetched_at) - epoch_us(page.fetched_at) BETWEEN 0 AND 60 * 1e6
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY responded_at, response_id) = 1
