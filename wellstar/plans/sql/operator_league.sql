SELECT
    operator_name, sum(volume_boe) AS production_boe, count(DISTINCT uwi) AS producing_wells,
    production_boe / producing_wells AS production_per_well,
    row_number() OVER (ORDER BY round(production_boe, 4) DESC, operator_name NULLS LAST) AS place
FROM report_lines
GROUP BY operator_name
