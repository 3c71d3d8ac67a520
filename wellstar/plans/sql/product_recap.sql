SELECT *, (row_number() OVER (ORDER BY round(volume_boe, 4) DESC, product_type))::INTEGER AS place
FROM (
    SELECT product_type, count(*) AS line_count, sum(volume_brut) AS volume_brut, sum(volume_boe) AS volume_boe
    FROM ingest_filings
    GROUP BY ALL
)
