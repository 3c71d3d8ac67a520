SELECT date_key, sum(volume_boe) AS production_boe, avg(wcs_cad) AS mean_wcs_cad
FROM build_production_fact
GROUP BY ALL
