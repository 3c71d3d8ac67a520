SELECT * FROM build_emissions
