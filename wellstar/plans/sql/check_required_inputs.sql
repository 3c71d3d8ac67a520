SELECT *, CASE WHEN found > 0 THEN 'pass' WHEN input_name = 'FLARE' THEN 'info' ELSE 'error' END AS status
FROM (
    SELECT 'WTI' AS input_name, count(*) AS found FROM read_price_feeds WHERE feed = 'oil' AND series = 'WTI'
    UNION ALL SELECT 'WCS', count(*) FROM read_price_feeds WHERE feed = 'oil' AND series = 'WCS'
    UNION ALL SELECT 'GAS_PRICE', count(*) FROM read_price_feeds WHERE feed = 'gas'
    UNION ALL SELECT 'EMITTING', count(*) FROM declared_lines
    UNION ALL SELECT 'FLARE', count(*) FROM declared_lines WHERE activity_type = 'FLARE'
)
