SELECT
    count(*) AS n_mois, count(gaz_cad_gj) AS n_renseignes,
    count(*) FILTER (gaz_cad_gj NOT BETWEEN 0 AND 25) AS n_hors_bande,
    count(*) FILTER (gaz_prix_reporte) AS n_reportes,
    n_renseignes < n_mois OR n_hors_bande > 0 OR n_reportes > 3 AS failed
FROM ingest_prices
