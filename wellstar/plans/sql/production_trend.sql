SELECT
    date_key, sum(volume_boe) AS production_boe,
    avg(sum(volume_boe)) OVER (ORDER BY date_key ROWS 2 PRECEDING) AS production_ma3
FROM build_date_dim
LEFT JOIN marketed_lines USING (date_key)
GROUP BY date_key
