WITH grid AS (
    SELECT well_key, region, unnest((SELECT list(date_key) FROM build_date_dim)) AS date_key
    FROM (SELECT DISTINCT well_key FROM well_series)
    JOIN build_well_dim ON upper(trim(uwi, ' ')) = well_key
), steps AS (
    SELECT
        region, date_key, coalesce(boe, 0) AS now, lag(coalesce(boe, 0)) OVER w AS earlier,
        CASE WHEN now > 0 AND earlier > 0 THEN 'continuing' WHEN earlier > 0 THEN 'stopped'
            WHEN now > 0 AND count(nullif(boe, 0)) OVER w > 1 THEN 'restarted' WHEN now > 0 THEN 'new' END AS kind
    FROM grid LEFT JOIN well_series USING (well_key, date_key)
    WINDOW w AS (PARTITION BY well_key ORDER BY date_key)
)
SELECT
    region, date_key, sum(earlier) AS previous_boe,
    sum(if(kind = 'new', now - earlier, 0)) AS new_boe,
    sum(if(kind = 'restarted', now - earlier, 0)) AS restarted_boe,
    sum(if(kind = 'stopped', now - earlier, 0)) AS stopped_boe,
    sum(if(kind = 'continuing', now - earlier, 0)) AS continuing_boe,
    sum(now) AS production_boe,
    count(*) FILTER (kind = 'new') AS new_wells, count(*) FILTER (kind = 'restarted') AS restarted_wells,
    count(*) FILTER (kind = 'stopped') AS stopped_wells, count(*) FILTER (kind = 'continuing') AS continuing_wells
FROM steps
WHERE earlier IS NOT NULL
GROUP BY region, date_key
