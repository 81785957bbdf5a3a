-- Deposit drivers pivoted to one row per portfolio, scenario and month.
WITH dep AS (
  SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1
    AND regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'deposit'
), cells AS (
  SELECT DISTINCT d.portfolio_id, d.scenario, d.driver, d.t, d.value
  FROM driver_cells d JOIN dep USING (portfolio_id) WHERE d.sheet = 'other_inputs'
)
SELECT portfolio_id, scenario, t,
  max(CASE WHEN driver = 'eop' THEN coalesce(value, 0) END) AS eop,
  max(CASE WHEN driver = 'bond_par_value' THEN coalesce(value, 0) END) AS bond_par_value,
  max(CASE WHEN driver = 'bond_nii_rate' THEN coalesce(value, 0) END) AS bond_nii_rate,
  max(CASE WHEN driver = 'bond_maturity' THEN coalesce(value, 0) END) AS bond_maturity,
  max(CASE WHEN driver = 'debit_cards_num' THEN coalesce(value, 0) END) AS debit_cards_num,
  max(CASE WHEN driver = 'fee_per_card' THEN coalesce(value, 0) END) AS fee_per_card,
  max(CASE WHEN driver = 'other_fees_per_active' THEN coalesce(value, 0) END) AS other_fees_per_active,
  max(CASE WHEN driver = 'active_customers' THEN coalesce(value, 0) END) AS active_customers,
  max(CASE WHEN driver = 'remittance_historical' THEN coalesce(value, 0) END) AS remittance_historical,
  max(CASE WHEN driver = 'remittance_growth_rate' THEN coalesce(value, 0) END) AS remittance_growth_rate,
  max(CASE WHEN driver = 'fe_credit' THEN coalesce(value, 0) END) AS fe_credit
FROM cells GROUP BY portfolio_id, scenario, t
