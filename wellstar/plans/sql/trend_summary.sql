WITH series AS (
    SELECT 'none' AS slicer, NULL AS slicer_value, t, sum(volume_boe) AS boe, true AS selected,
        (SELECT max(annee * 12 + mois) FROM build_date_dim) AS anchor
    FROM report_lines GROUP BY t
    UNION ALL
    SELECT 'status', status, t, sum(volume_boe), true, (SELECT max(annee * 12 + mois) FROM build_date_dim)
    FROM report_lines GROUP BY status, t
    UNION ALL
    SELECT 'year', y.annee::VARCHAR, t, sum(volume_boe), l.annee = y.annee, anchor
    FROM (SELECT annee, max(annee * 12 + mois) AS anchor FROM build_date_dim GROUP BY ALL) AS y
    LEFT JOIN report_lines AS l ON t <= anchor
    GROUP BY ALL
)
SELECT
    slicer, slicer_value,
    sum(boe) FILTER (t = anchor) AS last_month_boe,
    sum(boe) FILTER (anchor - t < 12) AS run_rate_boe,
    sum(boe) FILTER (anchor - t BETWEEN 12 AND 23) AS prior_12m_boe,
    coalesce(run_rate_boe, 0) / nullif(prior_12m_boe, 0) - 1 AS yoy_trend,
    avg(boe) FILTER (selected) AS monthly_mean,
    stddev_pop(boe) FILTER (selected) AS monthly_stddev,
    monthly_stddev / nullif(monthly_mean, 0) AS monthly_cv
FROM series
GROUP BY slicer, slicer_value
