SELECT * FROM ingest_well_register
UNION ALL BY NAME
SELECT uwi, 'Puits hors référentiel AER' AS region FROM unregistered_wells
