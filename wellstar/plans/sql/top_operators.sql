SELECT
    operator_id, sum(volume_boe) AS production_boe,
    (row_number() OVER (ORDER BY round(production_boe, 4) DESC, operator_id))::INTEGER AS place
FROM ingest_filings
WHERE activity_type = 'PROD' AND operator_id IS NOT NULL
GROUP BY operator_id
QUALIFY place <= 10
