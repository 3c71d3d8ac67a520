SELECT row_number() OVER (ORDER BY date_key, uwi, product_type)::INTEGER AS row_no, *
FROM build_costs
QUALIFY row_no <= 5
