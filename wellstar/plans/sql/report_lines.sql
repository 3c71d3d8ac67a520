-- The fact's lines with their well, matched ignoring case and surrounding spaces.
SELECT
    f.* EXCLUDE (uwi), w.*,
    date_key // 100 AS annee, date_key % 100 AS mois, annee * 12 + mois AS t
FROM build_production_fact AS f
JOIN build_well_dim AS w ON upper(trim(f.uwi, ' ')) = upper(trim(w.uwi, ' '))
