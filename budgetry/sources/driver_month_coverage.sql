-- Months supplied per portfolio, scenario and assumption sheet, and forecast months missing.
WITH valid AS (
  SELECT * FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') IN ('loan', 'overdraft', 'creditcard', 'deposit', 'investment', 'insurance')
), m AS (SELECT DISTINCT d.portfolio_id, d.scenario, d.sheet, d.t, v.num_months FROM driver_cells d JOIN valid v USING (portfolio_id))
SELECT portfolio_id, scenario, sheet, CAST(min(t) AS INTEGER) AS first_t, CAST(max(t) AS INTEGER) AS last_t,
       CAST(count(*) AS INTEGER) AS months,
       CAST(any_value(num_months) - count(CASE WHEN t >= 0 AND t < num_months THEN 1 END) AS INTEGER) AS missing_forecast
FROM m GROUP BY ALL
