SELECT date_key, region, production_boe, revenu_estime_cad FROM build_monthly_kpis
