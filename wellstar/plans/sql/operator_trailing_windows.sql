WITH grid AS (
    SELECT operator_name, unnest((SELECT list(date_key) FROM build_date_dim)) AS date_key
    FROM (SELECT DISTINCT operator_name FROM report_lines)
), lagged AS (
    SELECT g.*, g.date_key // 100 * 12 + g.date_key % 100 - t AS age, boe
    FROM grid AS g
    JOIN (SELECT operator_name, t, sum(volume_boe) AS boe FROM report_lines GROUP BY ALL) AS m
        ON m.operator_name IS NOT DISTINCT FROM g.operator_name
)
SELECT
    operator_name, date_key,
    sum(boe) FILTER (age = 0) AS production_boe,
    avg(boe) FILTER (age BETWEEN 0 AND 2) AS production_ma3,
    sum(boe) FILTER (age BETWEEN 0 AND 11) AS trailing_12m_boe,
    sum(boe) FILTER (age BETWEEN 12 AND 23) AS prior_12m_boe,
    coalesce(trailing_12m_boe, 0) / nullif(prior_12m_boe, 0) - 1 AS yoy_trend
FROM lagged
GROUP BY operator_name, date_key
