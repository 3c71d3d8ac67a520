WITH quoted AS (
    SELECT
        date_key, date, annee * 12 + mois AS t,
        last(obs_value ORDER BY response_no, entry_no) FILTER (feed = 'oil' AND series = 'WTI') AS wti,
        last(obs_value ORDER BY response_no, entry_no) FILTER (feed = 'oil' AND series = 'WCS') AS wcs,
        last(obs_value ORDER BY response_no, entry_no) FILTER (feed = 'gas') AS gas,
        avg(obs_value) FILTER (feed = 'fx') AS fx
    FROM build_date_dim
    LEFT JOIN read_price_feeds ON date_trunc('month', obs_day) = date
    GROUP BY ALL
), neighbours AS (
    SELECT
        *,
        max((t, wti)) FILTER (wti IS NOT NULL) OVER past AS wti_0,
        min((t, wti)) FILTER (wti IS NOT NULL) OVER future AS wti_1,
        max((t, wcs)) FILTER (wcs IS NOT NULL) OVER past AS wcs_0,
        min((t, wcs)) FILTER (wcs IS NOT NULL) OVER future AS wcs_1,
        coalesce(last_value(gas IGNORE NULLS) OVER past, last_value(gas IGNORE NULLS) OVER future) AS gaz_cad_gj,
        coalesce(last_value(fx IGNORE NULLS) OVER past, last_value(fx IGNORE NULLS) OVER future) AS taux_usdcad
    FROM quoted
    WINDOW past AS (ORDER BY t), future AS (ORDER BY t DESC)
)
SELECT
    date_key, date,
    coalesce(wti, (wti_0[2] * (wti_1[1] - t) + wti_1[2] * (t - wti_0[1])) / (wti_1[1] - wti_0[1]),
        wti_0[2], wti_1[2]) AS wti_usd,
    coalesce(wcs, (wcs_0[2] * (wcs_1[1] - t) + wcs_1[2] * (t - wcs_0[1])) / (wcs_1[1] - wcs_0[1]),
        wcs_0[2], wcs_1[2]) AS wcs_usd,
    taux_usdcad, wcs_usd * taux_usdcad AS wcs_cad, gaz_cad_gj, gas IS NULL AS gaz_prix_reporte
FROM neighbours
