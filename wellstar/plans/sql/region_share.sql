SELECT
    date_key, product_type, region, sum(volume_boe) AS production_boe,
    production_boe / nullif(sum(production_boe) OVER (PARTITION BY date_key, product_type), 0) AS region_share
FROM report_lines
GROUP BY date_key, product_type, region
