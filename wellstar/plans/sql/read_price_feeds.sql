WITH arrays AS (
    SELECT response_no, feed,
        CASE feed WHEN 'fx' THEN json_extract(try_cast(body AS JSON), '$.observations[*]')
            ELSE json_extract(try_cast(body AS JSON), '$[*]') END AS elements
    FROM price_feeds
    WHERE feed IN ('oil', 'gas', 'fx')
), entries AS (
    SELECT
        response_no, feed, generate_subscripts(elements, 1) - 1 AS entry_no,
        regexp_replace(unnest(elements), '" *(Date|Type|Value) *":', '"\1":', 'g')::JSON AS entry
    FROM arrays
), cells AS (
    SELECT
        *,
        left(if(feed = 'fx', entry ->> '$.d', entry ->> '$.Date'), 10) AS day_text,
        if(feed = 'fx', entry ->> '$.FXUSDCAD.v', entry ->> '$.Value') AS value_text
    FROM entries
)
SELECT
    response_no, entry_no::INTEGER AS entry_no, feed,
    CASE feed WHEN 'fx' THEN 'USDCAD' WHEN 'gas' THEN 'GAS' ELSE upper(trim(entry ->> '$.Type')) END AS series,
    try_cast(day_text AS DATE) AS obs_day,
    try_cast(value_text AS DOUBLE) AS obs_value
FROM cells
WHERE regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND obs_day IS NOT NULL AND isfinite(obs_value)
