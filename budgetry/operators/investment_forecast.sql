-- Investment income: sales recognised one third last month and two thirds this month.
WITH inv AS (
  SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1
    AND regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'investment'
), cells AS (
  SELECT DISTINCT d.portfolio_id, d.scenario, d.sheet, d.driver, d.t, d.value
  FROM driver_cells d JOIN inv USING (portfolio_id) WHERE d.sheet IN ('to_nii', 'to_nfi')
), w AS (
  SELECT portfolio_id, scenario, sheet, t,
         max(CASE WHEN driver = 'sales' THEN value END) AS sales,
         max(CASE WHEN driver = 'rate' THEN value END) AS rate,
         max(CASE WHEN driver = 'maturity' THEN value END) AS maturity
  FROM cells GROUP BY ALL
), x AS (
  SELECT c.portfolio_id, c.scenario, c.sheet, c.t,
         (p.sales / 3 + 2 * c.sales / 3) * c.rate * c.maturity / 360 AS x
  FROM w c LEFT JOIN w p ON p.portfolio_id = c.portfolio_id AND p.scenario = c.scenario AND p.sheet = c.sheet
                         AND p.t = c.t - 1
), keys AS (SELECT DISTINCT portfolio_id, scenario, t FROM cells)
SELECT k.portfolio_id, k.scenario, k.t, a.x AS nii, b.x AS nfi, a.x + b.x AS toi
FROM keys k JOIN inv USING (portfolio_id)
LEFT JOIN x a ON a.portfolio_id = k.portfolio_id AND a.scenario = k.scenario AND a.t = k.t AND a.sheet = 'to_nii'
LEFT JOIN x b ON b.portfolio_id = k.portfolio_id AND b.scenario = k.scenario AND b.t = k.t AND b.sheet = 'to_nfi'
WHERE k.t >= 0 AND k.t < inv.num_months
