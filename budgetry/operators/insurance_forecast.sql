-- Insurance fee income: contracts times premium, commission and fee factors.
WITH ins AS (
  SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1
    AND regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'insurance'
), cells AS (
  SELECT DISTINCT d.portfolio_id, d.scenario, d.driver, d.t, coalesce(d.value, 0) AS value
  FROM driver_cells d JOIN ins USING (portfolio_id) WHERE d.sheet = 'other_inputs'
), w AS (
  SELECT portfolio_id, scenario, t,
    coalesce(max(CASE WHEN driver = 'number_contract' THEN value END), 0)
    * coalesce(max(CASE WHEN driver = 'ape_per_contract' THEN value END), 0)
    * coalesce(max(CASE WHEN driver = 'premium_to_ape' THEN value END), 0)
    * coalesce(max(CASE WHEN driver = 'commission_to_premium' THEN value END), 0)
    * coalesce(max(CASE WHEN driver = 'nfi_to_commission' THEN value END), 0) AS nfi
  FROM cells GROUP BY ALL
)
SELECT w.portfolio_id, w.scenario, w.t, 0.0 AS nii, w.nfi, w.nfi AS toi
FROM w JOIN ins USING (portfolio_id) WHERE w.t >= 0 AND w.t < ins.num_months
