SELECT
    operator_id, date_key, uwi, sum(co2_tonnes) AS co2_tonnes, sum(ch4_tonnes) AS ch4_tonnes,
    sum(co2eq_total) AS co2eq_total
FROM declared_lines
ANTI JOIN allocation_weights USING (operator_id, date_key)
WHERE is_facility
GROUP BY ALL
