WITH producers AS (
    SELECT uwi, radians(latitude) AS north, radians(longitude) AS east, sum(boe) AS boe, count(*) AS months
    FROM well_series JOIN ingest_well_register ON uwi = well_key
    WHERE well_series.boe > 0
    GROUP BY ALL
), offsets AS (
    SELECT w.uwi, o.boe, o.months, 2 * 6371 * asin(sqrt(
        sin((o.north - w.north) / 2) ** 2 + cos(w.north) * cos(o.north) * sin((o.east - w.east) / 2) ** 2)) AS km
    FROM producers w JOIN producers o ON w.uwi <> o.uwi
    WHERE km <= 3
)
SELECT uwi, any_value(w.boe / w.months) AS monthly_boe, count(km) AS offset_wells, min(km) AS nearest_km,
    sum(o.boe) / sum(o.months) AS offset_monthly_boe, monthly_boe / offset_monthly_boe AS relative_output
FROM producers w LEFT JOIN offsets o USING (uwi)
GROUP BY uwi
