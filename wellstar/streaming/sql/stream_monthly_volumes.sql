SELECT uwi, date_key, product_type, sum(volume_boe) AS volume_boe, count(*) AS line_count
FROM marketed_lines
GROUP BY ALL
HAVING sum(volume_boe) > 0
