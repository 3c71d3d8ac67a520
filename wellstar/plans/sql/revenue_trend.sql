SELECT
    date_key, sum(revenue) AS revenue_cad,
    avg(mean_cumulative) FILTER (spud_month BETWEEN '2023-09' AND '2023-12') AS cohort_rolling_avg
FROM (
    SELECT
        date_key, strftime(spud_date, '%Y-%m') AS spud_month, sum(revenu_estime_cad) AS revenue,
        avg(production_cumulative_boe) AS mean_cumulative
    FROM report_lines
    GROUP BY ALL
)
GROUP BY date_key
