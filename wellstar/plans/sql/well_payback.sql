WITH invested AS (
    SELECT uwi, min(date_key) AS first_key, first(capex ORDER BY date_key) AS capex_cad
    FROM build_costs GROUP BY uwi
), balances AS (
    SELECT *, round(coalesce(sum(revenu_estime_cad) OVER so_far, 0) - sum(opex_cad) OVER so_far - capex_cad, 2) AS balance
    FROM build_production_fact JOIN invested USING (uwi)
    WINDOW so_far AS (PARTITION BY uwi ORDER BY date_key)
)
SELECT uwi, first_key, capex_cad, sum(revenu_estime_cad) AS revenue_cad, sum(opex_cad) AS opex_cad,
    if(revenue_cad IS NULL, NULL, min(date_key) FILTER (date_key >= first_key AND balance >= 0)) AS payback_key,
    12 * (payback_key // 100 - first_key // 100) + payback_key % 100 - first_key % 100 + 1 AS payback_months
FROM balances
GROUP BY uwi, first_key, capex_cad
