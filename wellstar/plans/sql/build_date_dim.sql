SELECT
    (year(date) * 100 + month(date))::INTEGER AS date_key, date, year(date)::INTEGER AS annee,
    quarter(date)::INTEGER AS trimestre, month(date)::INTEGER AS mois, monthname(date) AS mois_nom,
    month(date) <= 3 AS is_hiver
FROM (
    SELECT unnest(generate_series(
        coalesce(min(date), DATE '2024-07-01'), coalesce(max(date), DATE '2026-06-01'), INTERVAL 1 MONTH
    ))::DATE AS date
    FROM ingest_filings
)
