-- Month-over-month change of deposit month-end balance, history included.
WITH dep AS (
  SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1
    AND regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'deposit'
), eop AS (
  SELECT DISTINCT d.portfolio_id, d.scenario, d.t, coalesce(d.value, 0) AS eop
  FROM driver_cells d JOIN dep USING (portfolio_id) WHERE d.sheet = 'other_inputs' AND d.driver = 'eop'
)
SELECT e.portfolio_id, e.scenario, e.t, e.eop, p.eop AS previous_eop, e.eop - p.eop AS change
FROM eop e LEFT JOIN eop p ON p.portfolio_id = e.portfolio_id AND p.scenario = e.scenario AND p.t = e.t - 1
