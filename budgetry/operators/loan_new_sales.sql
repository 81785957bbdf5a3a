-- New-book disbursement split over the buckets it lands in, with the bad-bank share.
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
), ns AS (
  SELECT portfolio_id, scenario, t, to_bucket, max(coalesce(rate, 0)) AS r
  FROM (SELECT DISTINCT f.* FROM flow_rates f JOIN loans USING (portfolio_id) WHERE f.from_bucket = 'new_sale')
  GROUP BY ALL
), a AS (
  SELECT g.portfolio_id, g.scenario, g.t, g.d, g.bb_rate * g.d AS nbb, b.bucket, g.d * coalesce(ns.r, 0) AS amt
  FROM g CROSS JOIN (VALUES ('B1A'), ('B1B'), ('B2'), ('B3'), ('B4+'), ('other')) b(bucket)
  LEFT JOIN ns ON ns.portfolio_id = g.portfolio_id AND ns.scenario = g.scenario AND ns.t = g.t AND ns.to_bucket = b.bucket
), tot AS (
  SELECT portfolio_id, scenario, t, any_value(d) AS d, any_value(nbb) AS nbb,
         sum(CASE WHEN bucket IN ('B1A', 'B1B', 'B2', 'B3') THEN amt END) AS s_od,
         sum(CASE WHEN bucket IN ('B1B', 'B2', 'B3') THEN amt END) AS s_ovd
  FROM a GROUP BY ALL
)
SELECT a.portfolio_id, a.scenario, a.t, a.bucket, a.amt AS amount, tot.nbb, tot.d + tot.nbb - tot.s_ovd AS n_n0
FROM a JOIN tot USING (portfolio_id, scenario, t)
UNION ALL
SELECT portfolio_id, scenario, t, 'B0', d - s_od + nbb, nbb, d + nbb - s_ovd FROM tot
