-- uses: judged_lines, accepted_lines
SELECT
    make_timestamp(epoch_us(raw.received_at))::DATE AS day,
    coalesce(raw.dest_country, '') AS dest_country,
    count(good.line_no) AS accepted,
    count(raw.reject_reason) AS rejected,
    coalesce(sum(good.declared_value), 0) AS declared_value,
    coalesce(sum(good.gross_kg), 0)::DECIMAL(28, 3) AS gross_kg
FROM judged_lines AS raw LEFT JOIN accepted_lines AS good USING (manifest_id, line_no)
GROUP BY ALL
