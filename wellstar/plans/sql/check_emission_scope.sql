SELECT *, co2eq_hors_production / nullif(co2eq_total, 0) AS orphan_share, (orphan_share > 0.01) IS TRUE AS failed
FROM (
    SELECT
        coalesce(sum(co2eq_total) FILTER (length(uwi) = 16 AND produced IS NULL), 0) AS co2eq_hors_production,
        sum(co2eq_total) AS co2eq_total
    FROM build_emissions
    LEFT JOIN (SELECT DISTINCT uwi, date_key, true AS produced FROM marketed_lines) USING (uwi, date_key)
)
