SELECT uwi, date_key, product_type, sum(volume_boe) AS volume_boe
FROM marketed_lines
GROUP BY ALL
HAVING sum(volume_boe) > 0
