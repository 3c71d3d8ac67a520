SELECT
    date_key, uwi, product_type, activity_type, volume_boe, volume_brut, wcs_cad, gaz_cad_gj,
    volume_boe * if(product_type = 'GAS', 6.34 * gaz_cad_gj, wcs_cad) AS revenu_estime_cad,
    coalesce((opex_forage + opex_maintenance) * volume_boe / nullif(sum(volume_boe) OVER cell, 0), 0) AS opex_cad,
    coalesce(e.co2_tonnes * volume_boe / nullif(sum(volume_boe) OVER well_month, 0), 0) AS co2_tonnes,
    coalesce(e.co2eq_total * volume_boe / nullif(sum(volume_boe) OVER well_month, 0), 0) AS co2eq_tonnes,
    sum(volume_boe) OVER (PARTITION BY uwi ORDER BY date_key) AS production_cumulative_boe
FROM marketed_lines
LEFT JOIN ingest_prices USING (date_key)
LEFT JOIN build_costs USING (uwi, date_key, product_type)
LEFT JOIN build_emissions AS e USING (uwi, date_key)
WINDOW well_month AS (PARTITION BY uwi, date_key), cell AS (PARTITION BY uwi, date_key, product_type)
