SELECT
    date_key,
    sum(volume_boe * if(product_type = 'GAS', 6.34 * gaz_cad_gj, wcs_cad)) AS revenue_cad,
    sum(volume_boe * if(product_type = 'GAS', 6.34 * gaz_cad_gj, (wti_usd - 17.50) * taux_usdcad))
        AS fixed_differential_cad,
    sum(volume_boe * if(product_type = 'GAS', 0, wcs_cad)) AS liquids_only_cad,
    sum(volume_boe * wcs_cad) AS gas_as_oil_cad
FROM marketed_lines
LEFT JOIN ingest_prices USING (date_key)
GROUP BY date_key
