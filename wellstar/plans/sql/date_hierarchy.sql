WITH days AS (
    SELECT calendar_name, unnest(generate_series(
        make_date(year(min(day)), 1, 1), make_date(year(max(day)), 12, 31), INTERVAL 1 DAY))::DATE AS date
    FROM (
        SELECT 'filing' AS calendar_name, date AS day FROM build_date_dim
        UNION ALL
        SELECT 'spud', spud_date FROM ingest_well_register
    )
    GROUP BY calendar_name
)
SELECT
    calendar_name, date, year(date)::INTEGER AS annee, quarter(date)::INTEGER AS no_trimestre,
    'Trim ' || quarter(date) AS trimestre, month(date)::INTEGER AS no_mois, day(date)::INTEGER AS jour
FROM days
