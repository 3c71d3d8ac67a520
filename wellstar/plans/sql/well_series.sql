-- Boe per well key and month with lines; t numbers the months.
SELECT well_key, date_key, date, year(date) * 12 + month(date) AS t, sum(volume_boe) AS boe
FROM marketed_lines
GROUP BY ALL
