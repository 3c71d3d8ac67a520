SELECT uwi, operator_id, date_key, activity_type, volume_m3, is_facility, co2_tonnes, ch4_tonnes, co2eq_total
FROM declared_lines
