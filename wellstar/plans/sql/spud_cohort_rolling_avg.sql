SELECT
    (year(vintage) * 100 + month(vintage))::INTEGER AS spud_key, mean_cumulative_boe,
    avg(mean_cumulative_boe) OVER (ORDER BY vintage RANGE INTERVAL 3 MONTH PRECEDING) AS rolling_avg
FROM (
    SELECT date_trunc('month', spud_date) AS vintage, avg(production_cumulative_boe) AS mean_cumulative_boe
    FROM report_lines
    WHERE spud_date IS NOT NULL
    GROUP BY ALL
)
