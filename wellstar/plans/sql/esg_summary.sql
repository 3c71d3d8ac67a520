SELECT
    region, annee, co2_tonnes, co2eq_tonnes, co2_tonnes / nullif(boe, 0) AS carbon_intensity,
    0.040::DOUBLE AS intensity_target, (carbon_intensity - 0.040) / 0.040 AS target_gap
FROM region_year_sums
