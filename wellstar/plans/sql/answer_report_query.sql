WITH totals AS (
    SELECT
        CASE grouping(region, annee) WHEN 0 THEN 'region, annee' WHEN 1 THEN 'region' ELSE 'total' END AS grain,
        region, annee, max(t) AS anchor, sum(volume_boe) AS boe, count(DISTINCT uwi) AS producing_wells,
        sum(revenu_estime_cad) AS revenue_cad, sum(opex_cad) AS opex, sum(co2_tonnes) AS co2
    FROM (
        SELECT * FROM report_lines
        UNION ALL BY NAME
        SELECT region, unnest(
            (SELECT list({annee: annee, t: annee * 12 + mois}) FROM build_date_dim), recursive := true)
        FROM (SELECT DISTINCT region FROM report_lines)
        UNION ALL BY NAME
        SELECT DISTINCT region FROM ingest_well_register
    )
    GROUP BY ROLLUP (region, annee)
    HAVING grouping(annee) = 1 OR annee IS NOT NULL
)
SELECT
    grain, region, annee, boe AS production_boe, producing_wells,
    (SELECT count(*) FROM build_well_dim
        WHERE status = 'ACTIVE' AND region = coalesce(g.region, region)) AS active_wells,
    boe / (SELECT nullif(sum(volume_boe), 0) FROM report_lines
        WHERE annee = coalesce(g.annee, annee)) AS region_share,
    (
        SELECT coalesce(sum(volume_boe) FILTER (age < 12), 0) / nullif(sum(volume_boe) FILTER (age >= 12), 0) - 1
        FROM (SELECT volume_boe, g.anchor - t AS age FROM report_lines WHERE region = coalesce(g.region, region))
        WHERE age BETWEEN 0 AND 23
    ) AS yoy_trend,
    revenue_cad, opex / nullif(boe, 0) AS opex_per_boe,
    (revenue_cad - opex) / nullif(revenue_cad, 0) AS operating_margin,
    co2 / nullif(boe, 0) AS carbon_intensity
FROM totals AS g
