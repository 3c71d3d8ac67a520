SELECT
    count(*) AS months, avg(wti_usd - wcs_usd) AS spread_mean, min(wti_usd - wcs_usd) AS spread_min,
    max(wti_usd - wcs_usd) AS spread_max, avg(gaz_cad_gj) AS gas_mean, min(gaz_cad_gj) AS gas_min,
    max(gaz_cad_gj) AS gas_max,
    coalesce(string_agg(strftime(date, '%Y-%m'), ', ' ORDER BY date) FILTER (gaz_prix_reporte), '') AS carried_months
FROM ingest_prices
