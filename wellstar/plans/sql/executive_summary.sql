SELECT
    slicer, slicer_value, sum(volume_boe) AS production_boe, sum(revenu_estime_cad) AS revenue_cad,
    sum(opex_cad) / nullif(production_boe, 0) AS opex_per_boe,
    sum(co2_tonnes) / nullif(production_boe, 0) AS carbon_intensity
FROM (
    SELECT
        *,
        unnest(['none', 'product', 'region', 'operator', 'year']) AS slicer,
        unnest([NULL, product_type, region, operator_name, annee::VARCHAR]) AS slicer_value
    FROM report_lines
)
GROUP BY slicer, slicer_value
