WITH filed AS (
    SELECT well_key, date_key, operator_id, sum(volume_boe) AS boe
    FROM marketed_lines WHERE operator_id IS NOT NULL GROUP BY ALL
), operated AS (
    SELECT well_key, date_key, first(operator_id ORDER BY round(boe, 4) DESC, operator_id) AS operator_id,
        sum(boe) AS boe
    FROM filed GROUP BY well_key, date_key
), runs AS (
    SELECT well_key, operator_id, min(date_key) AS first_key, max(date_key) AS last_key,
        count(*)::INTEGER AS months, sum(boe) AS production_boe
    FROM (
        SELECT *, row_number() OVER (PARTITION BY well_key ORDER BY date_key)
            - row_number() OVER (PARTITION BY well_key, operator_id ORDER BY date_key) AS run
        FROM operated
    )
    GROUP BY well_key, operator_id, run
)
SELECT
    well_key, (row_number() OVER w)::INTEGER AS period_no, operator_id,
    lag(operator_id) OVER w AS previous_operator_id, first_key, last_key, months, production_boe,
    lead(first_key) OVER w IS NULL AS is_latest
FROM runs
WINDOW w AS (PARTITION BY well_key ORDER BY first_key)
