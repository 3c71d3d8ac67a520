SELECT
    (SELECT coalesce(string_agg(DISTINCT activity_type, ', ' ORDER BY activity_type), '')
        FROM declared_lines) AS pathways,
    (SELECT sum(if(is_facility, volume_m3, 0)) / sum(volume_m3) FROM declared_lines) AS facility_share,
    count(DISTINCT uwi) AS emitting_ids, sum(co2_tonnes) / 1e6 AS co2_mt, sum(ch4_tonnes) / 1e6 AS ch4_mt,
    sum(co2eq_total) / 1e6 AS co2eq_mt, sum(co2eq_hors_puits) / 1e6 AS unplaced_mt,
    sum(co2eq_total)
        / (SELECT nullif(sum(volume_boe), 0) FROM marketed_lines WHERE operator_id IS NOT NULL) AS co2eq_per_boe,
    sum(co2eq_total) / (SELECT sum(co2eq_total) FROM declared_lines) AS conserved,
    (sum(co2eq_total) < 0.95 * (SELECT sum(co2eq_total) FROM declared_lines)) IS TRUE AS warn
FROM build_emissions
