-- The emitting lines with their masses, and the raw columns that some jobs need.
SELECT
    *,
    volume_brut * 1000 AS volume_m3,
    length(uwi) <> 16 AS is_facility,
    volume_brut * CASE activity_type
        WHEN 'FUEL' THEN 1.916 WHEN 'VENT' THEN 0.01 * 1.8393 ELSE 0.98 * 1.916 END AS co2_tonnes,
    volume_brut * CASE activity_type
        WHEN 'FUEL' THEN 0.000037 WHEN 'VENT' THEN 0.80 * 0.6784 ELSE 0.02 * 0.80 * 0.6784 END AS ch4_tonnes,
    co2_tonnes + 28 * ch4_tonnes AS co2eq_total
FROM typed_lines
WHERE failed_step IS NULL AND product_type = 'GAS' AND activity_type IN ('FUEL', 'VENT', 'FLARE')
    AND operator_id IS NOT NULL AND date IS NOT NULL AND volume_brut > 0
