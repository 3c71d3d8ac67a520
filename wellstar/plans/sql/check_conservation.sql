SELECT *, final_co2eq / declared_co2eq AS conserved, conserved < 0.95 AS warn
FROM (SELECT date_key, sum(co2eq_total) AS declared_co2eq FROM declared_lines GROUP BY ALL)
FULL JOIN (
    SELECT date_key, sum(co2eq_total) AS final_co2eq, sum(co2eq_hors_puits) AS unplaced_co2eq
    FROM build_emissions
    GROUP BY ALL
) USING (date_key)
