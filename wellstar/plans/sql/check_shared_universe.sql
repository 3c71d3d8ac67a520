SELECT DISTINCT uwi, date_key, 'production sans cout' AS anomalie
FROM marketed_lines ANTI JOIN build_costs USING (uwi, date_key)
UNION ALL
SELECT DISTINCT uwi, date_key, 'cout sans production'
FROM build_costs ANTI JOIN marketed_lines USING (uwi, date_key)
