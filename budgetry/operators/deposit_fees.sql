-- Net fee income of deposit portfolios per forecast month with any driver row.
WITH dep AS (
  SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1
    AND regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'deposit'
), cells AS (
  SELECT DISTINCT d.portfolio_id, d.scenario, d.driver, d.t, coalesce(d.value, 0) AS value
  FROM driver_cells d JOIN dep USING (portfolio_id) WHERE d.sheet = 'other_inputs'
), drv AS (
  SELECT portfolio_id, scenario, t,
    max(CASE WHEN driver = 'eop' THEN value END) AS eop,
    coalesce(max(CASE WHEN driver = 'bond_par_value' THEN value END), 0) AS bpv,
    coalesce(max(CASE WHEN driver = 'bond_nii_rate' THEN value END), 0) AS bnr,
    coalesce(max(CASE WHEN driver = 'bond_maturity' THEN value END), 0) AS bm,
    coalesce(max(CASE WHEN driver = 'debit_cards_num' THEN value END), 0) AS dcn,
    coalesce(max(CASE WHEN driver = 'fee_per_card' THEN value END), 0) AS fpc,
    coalesce(max(CASE WHEN driver = 'other_fees_per_active' THEN value END), 0) AS ofa,
    coalesce(max(CASE WHEN driver = 'active_customers' THEN value END), 0) AS ac,
    coalesce(max(CASE WHEN driver = 'remittance_historical' THEN value END), 0) AS rh,
    coalesce(max(CASE WHEN driver = 'remittance_growth_rate' THEN value END), 0) AS rg,
    coalesce(max(CASE WHEN driver = 'fe_credit' THEN value END), 0) AS fe
  FROM cells GROUP BY ALL
), grow AS (
  SELECT *, product(1 + rg) OVER (PARTITION BY portfolio_id, scenario ORDER BY t
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM drv
)
SELECT portfolio_id, scenario, t, dcn * fpc + ofa * ac + rh * g + fe AS nfi
FROM grow WHERE t >= 0
