WITH grid AS (
    SELECT well_key, unnest((SELECT generate_series(min(t), max(t)) FROM well_series)) AS t
    FROM (SELECT DISTINCT well_key FROM well_series)
), neighbours AS (
    SELECT
        well_key, t, boe,
        max((t, boe)) FILTER (boe IS NOT NULL) OVER (PARTITION BY well_key ORDER BY t) AS earlier,
        min((t, boe)) FILTER (boe IS NOT NULL) OVER (PARTITION BY well_key ORDER BY t DESC) AS later
    FROM grid
    LEFT JOIN well_series USING (well_key, t)
)
SELECT
    well_key, ((t - 1) // 12 * 100 + (t - 1) % 12 + 1)::INTEGER AS date_key, boe AS observed_boe,
    boe IS NULL AS is_filled, coalesce(earlier[2], later[2]) AS carried_boe,
    coalesce(boe, (earlier[2] * (later[1] - t) + later[2] * (t - earlier[1])) / (later[1] - earlier[1]),
        carried_boe) AS interpolated_boe
FROM neighbours
