SELECT
    well_key, months, first_key, exp(a) AS initial_boe, exp(b) AS monthly_factor,
    list_sum([exp(a + b * (last_age + n)) FOR n IN range(1, 7)]) AS next_6m_boe
FROM (
    SELECT
        well_key, count(*)::INTEGER AS months, min(date_key) AS first_key, max(age) AS last_age,
        regr_intercept(ln(boe), age) AS a, regr_slope(ln(boe), age) AS b
    FROM (SELECT *, t - min(t) OVER (PARTITION BY well_key) AS age FROM well_series WHERE boe > 0)
    GROUP BY well_key
)
WHERE months >= 6
