-- uses: rated_lines
SELECT DISTINCT *
FROM (
    SELECT
        manifest_id,
        waybill_no,
        hs_code,
        unnest([
            if(row_no IS NULL, 'unknown_code', NULL),
            if(flagged, 'anti_dumping', NULL),
            if(undervalued, 'undervalued', NULL)
        ]) AS alert,
        import_eur_kg
    FROM rated_lines
)
WHERE alert IS NOT NULL
