SELECT *, co2eq_tonnes / nullif(co2_tonnes, 0) AS ratio, (ratio NOT BETWEEN 1 AND 1.5) IS TRUE AS failed
FROM (SELECT sum(co2_tonnes) AS co2_tonnes, sum(co2eq_tonnes) AS co2eq_tonnes FROM build_production_fact)
