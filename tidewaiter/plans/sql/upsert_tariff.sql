-- uses: current_tariff, read_tariff_files
WITH latest AS (
    SELECT read_tariff_files.*
    FROM read_tariff_files JOIN tariff_files USING (file_id)
    WHERE problem IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY hs_code ORDER BY received_at DESC, file_id DESC, row_no DESC
    ) = 1
)
SELECT
    * EXCLUDE (file_id, row_no, problem),
    file_id,
    if(hs_code IN (SELECT hs_code FROM current_tariff), 'replaced', 'inserted') AS action
FROM latest
UNION ALL BY NAME
SELECT * EXCLUDE (row_no, flagged), 'kept' AS action
FROM current_tariff ANTI JOIN latest USING (hs_code)
