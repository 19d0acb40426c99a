-- uses: accepted_lines, duty_sightings
SELECT manifest_id, line_no, line.hs_code, received_at, page_id, fetched_at, duty, anti_dumping
FROM accepted_lines AS line
ASOF LEFT JOIN duty_sightings AS page ON line.hs_code = page.hs_code AND received_at >= fetched_at
