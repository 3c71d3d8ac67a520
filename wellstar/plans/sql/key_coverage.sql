SELECT
    count(*) AS filed_ids, (SELECT count(*) FROM ingest_well_register) AS registered_ids,
    count(region) AS common_ids, if(filed_ids = 0, 0, 100 * common_ids / filed_ids) AS coverage_pct,
    coverage_pct < 70 AS warn
FROM (SELECT DISTINCT uwi FROM ingest_filings)
LEFT JOIN ingest_well_register USING (uwi)
