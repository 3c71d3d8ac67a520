SELECT region, sum(co2_tonnes) AS co2_tonnes
FROM build_emissions_fact
GROUP BY ALL
