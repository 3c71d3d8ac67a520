SELECT date_key, 'wcs_positive' AS rule, wcs_usd AS observed FROM ingest_prices WHERE wcs_usd <= 0
UNION ALL
SELECT date_key, 'differential', wti_usd - wcs_usd
FROM ingest_prices WHERE coalesce(wti_usd - wcs_usd NOT BETWEEN 0 AND 45, true)
UNION ALL
SELECT date_key, 'fx', taux_usdcad FROM ingest_prices WHERE coalesce(taux_usdcad NOT BETWEEN 1.2 AND 1.5, true)
UNION ALL
SELECT date_key, 'gas', gaz_cad_gj FROM ingest_prices WHERE coalesce(gaz_cad_gj NOT BETWEEN 0 AND 25, true)
UNION ALL
SELECT date_key, 'nulls', NULL FROM ingest_prices WHERE wti_usd + wcs_cad + gaz_cad_gj IS NULL
