SELECT
    uwi, operator_name, sum(volume_boe) AS production_boe,
    row_number() OVER (ORDER BY round(production_boe, 4) DESC, uwi) AS place
FROM report_lines
GROUP BY uwi, operator_name
