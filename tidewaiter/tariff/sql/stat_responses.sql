-- Every statistics response once, with its array of entries; null if it is malformed.
SELECT
    response_id,
    cn8,
    fetched_at,
    if(json_type(document, '$.rows') = 'ARRAY', document -> '$.rows[*]', NULL) AS entries
FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS document FROM trade_stats)
