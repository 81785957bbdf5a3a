-- Principal part of the equal monthly instalment on new lending (payment rule 'emi').
WITH loans AS (SELECT * FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'loan'),
cells AS (
  SELECT DISTINCT d.portfolio_id, d.scenario, d.driver, d.t, coalesce(d.value, 0) AS value
  FROM driver_cells d JOIN loans USING (portfolio_id) WHERE d.sheet = 'other_inputs_new'
), drv AS (
  SELECT portfolio_id, scenario, t,
    coalesce(max(CASE WHEN driver = 'disbursement' THEN value END), 0) AS d,
    coalesce(max(CASE WHEN driver = 'newsale_to_bb_rate' THEN value END), 0) AS bb_rate,
    coalesce(max(CASE WHEN driver = 'tenor' THEN value END), 0) AS tenor,
    coalesce(max(CASE WHEN driver = 'grace_period' THEN value END), 0) AS grace,
    coalesce(max(CASE WHEN driver = 'lifetime_interest' THEN value END), 0) AS li,
    count(CASE WHEN driver = 'tenor' THEN 1 END) AS has_tenor
  FROM cells GROUP BY ALL
), grid AS (
  SELECT l.portfolio_id, k.scenario, CAST(r.t AS INTEGER) AS t, lower(l.payment_method) AS method
  FROM loans l JOIN (SELECT DISTINCT portfolio_id, scenario FROM cells) k USING (portfolio_id), range(0, l.num_months) r(t)
), g AS (
  SELECT grid.*, coalesce(drv.d, 0) AS d, coalesce(drv.bb_rate, 0) AS bb_rate, coalesce(drv.tenor, 0) AS tenor,
         coalesce(drv.grace, 0) AS grace, coalesce(drv.li, 0) AS li, coalesce(drv.has_tenor, 0) AS has_tenor,
         (SELECT coalesce(sum(x.d), 0) FROM drv x WHERE x.portfolio_id = grid.portfolio_id AND x.scenario = grid.scenario
            AND x.t <= grid.t - 1) AS cum_prev,
         (SELECT coalesce(sum(x.d), 0) FROM drv x WHERE x.portfolio_id = grid.portfolio_id AND x.scenario = grid.scenario
            AND x.t <= grid.t) AS cum_cur
  FROM grid LEFT JOIN drv USING (portfolio_id, scenario, t)
)
SELECT portfolio_id, scenario, t,
  CASE WHEN t < grace THEN 0.0
       WHEN tenor = 0 THEN NULL
       WHEN li / 12 = 0 THEN cum_prev / tenor
       ELSE cum_prev * (li / 12) * pow(1 + li / 12, (t + 1) / 2.0 - 1) / nullif(pow(1 + li / 12, tenor) - 1, 0) END AS principal
FROM g WHERE method = 'emi'
