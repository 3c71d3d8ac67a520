WITH stranded AS (
    SELECT * FROM build_emissions ANTI JOIN monthly_volumes USING (uwi, date_key)
)
SELECT
    date_key,
    (SELECT coalesce(sum(co2_tonnes), 0) FROM declared_lines
        WHERE date_key = d.date_key) AS declared_co2,
    (SELECT coalesce(sum(co2_tonnes), 0) FROM build_emissions_fact
        WHERE date_key = d.date_key) AS emissions_fact_co2,
    (SELECT coalesce(sum(co2_tonnes), 0) FROM build_monthly_kpis
        WHERE date_key = d.date_key) AS kpi_co2,
    (SELECT coalesce(sum(co2_tonnes), 0) FROM build_production_fact
        WHERE date_key = d.date_key) AS production_fact_co2,
    (SELECT coalesce(sum(co2_tonnes), 0) FROM stranded
        WHERE date_key = d.date_key AND length(uwi) = 16) AS idle_well_co2,
    (SELECT coalesce(sum(co2_tonnes), 0) FROM stranded
        WHERE date_key = d.date_key AND length(uwi) <> 16) AS unplaced_co2
FROM build_date_dim AS d
