SELECT region FROM build_well_dim
UNION
SELECT region FROM build_monthly_kpis
