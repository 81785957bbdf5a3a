-- Closing deposit month-end balance of each calendar year of the forecast.
WITH dep AS (
  SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1
    AND regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'deposit'
), eop AS (
  SELECT DISTINCT d.portfolio_id, d.scenario, d.t, coalesce(d.value, 0) AS eop,
         CAST(make_date(p.start_year, p.start_month, 1) + to_months(d.t) AS DATE) AS month
  FROM driver_cells d JOIN dep p USING (portfolio_id)
  WHERE d.sheet = 'other_inputs' AND d.driver = 'eop' AND d.t >= 0 AND d.t < p.num_months
)
SELECT portfolio_id, scenario, CAST(year(month) AS INTEGER) AS year, max(month) AS closing_month,
       arg_max(eop, month) AS closing_eop
FROM eop GROUP BY ALL
