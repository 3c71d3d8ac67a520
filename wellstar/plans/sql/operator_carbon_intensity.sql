SELECT *, co2_tonnes / nullif(production_boe, 0) AS carbon_intensity, (carbon_intensity - 0.040) / 0.040 AS target_gap
FROM (
    SELECT
        operator_id, date_key // 100 AS annee,
        sum(if(activity_type = 'PROD', volume_boe, 0)) AS production_boe,
        sum(coalesce(co2_tonnes, 0)) AS co2_tonnes, sum(coalesce(co2eq_total, 0)) AS co2eq_tonnes,
        sum(if(activity_type = 'FUEL', co2eq_total, 0)) AS fuel_co2eq,
        sum(if(activity_type = 'VENT', co2eq_total, 0)) AS vent_co2eq,
        sum(if(activity_type = 'FLARE', co2eq_total, 0)) AS flare_co2eq
    FROM (SELECT * FROM marketed_lines UNION ALL BY NAME SELECT * FROM declared_lines)
    WHERE operator_id IS NOT NULL
    GROUP BY ALL
)
