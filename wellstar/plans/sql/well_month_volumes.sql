SELECT uwi, date_key, sum(volume_boe) AS volume_boe
FROM monthly_volumes
GROUP BY ALL
