-- uses: missing_codes, current_tariff
WITH near AS (
    SELECT
        unknown.hs_code,
        known.hs_code AS candidate,
        levenshtein(unknown.hs_code, known.hs_code)::INTEGER AS distance
    FROM missing_codes AS unknown
    JOIN current_tariff AS known ON levenshtein(unknown.hs_code, known.hs_code) <= 2
),
compared AS (
    SELECT
        *,
        len([n FOR n IN range(1, length(hs_code) + 1) IF starts_with(candidate, left(hs_code, n))])
            ::INTEGER AS common_prefix
    FROM near
)
SELECT
    hs_code,
    row_number() OVER (PARTITION BY hs_code ORDER BY distance, common_prefix DESC, candidate)
        ::INTEGER AS choice_no,
    * EXCLUDE (hs_code)
FROM compared
QUALIFY choice_no <= 3
