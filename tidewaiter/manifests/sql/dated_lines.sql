-- Accepted lines with their day and month of receipt in UTC.
-- uses: accepted_lines
SELECT *, make_timestamp(epoch_us(received_at))::DATE AS day, strftime(day, '%Y-%m') AS month
FROM accepted_lines
