WITH facilities AS (
    SELECT operator_id, date_key, sum(co2_tonnes) AS co2, sum(ch4_tonnes) AS ch4
    FROM declared_lines
    WHERE is_facility
    GROUP BY ALL
), parts AS (
    SELECT uwi, date_key, 'declared' AS origin, co2_tonnes AS co2, ch4_tonnes AS ch4
    FROM declared_lines WHERE NOT is_facility
    UNION ALL
    SELECT uwi, date_key, 'allocated', co2 * weight, ch4 * weight
    FROM facilities JOIN allocation_weights USING (operator_id, date_key)
    UNION ALL
    SELECT uwi, date_key, 'unplaced', co2_tonnes, ch4_tonnes
    FROM unallocated_emissions
)
SELECT
    uwi, date_key, sum(co2) AS co2_tonnes, sum(ch4) AS ch4_tonnes,
    sum(co2 + 28 * ch4) AS co2eq_total, 'Scope1' AS scope,
    sum(if(origin = 'declared', co2 + 28 * ch4, 0)) AS co2eq_declare_puits,
    sum(if(origin = 'allocated', co2 + 28 * ch4, 0)) AS co2eq_reparti_installation,
    sum(if(origin = 'unplaced', co2 + 28 * ch4, 0)) AS co2eq_hors_puits
FROM parts
GROUP BY ALL
