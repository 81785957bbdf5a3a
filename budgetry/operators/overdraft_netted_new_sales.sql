-- Earlier overdraft new sales: B0 also nets the new-sale row's pay-off rate.
WITH ods AS (SELECT * FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'overdraft'),
cells AS (
  SELECT DISTINCT d.portfolio_id, d.scenario, d.driver, d.t, coalesce(d.value, 0) AS value
  FROM driver_cells d JOIN ods USING (portfolio_id) WHERE d.sheet = 'other_inputs'
), drv AS (
  SELECT portfolio_id, scenario, t,
    coalesce(max(CASE WHEN driver = 'disbursement' THEN value END), 0) AS d,
    coalesce(max(CASE WHEN driver = 'newsale_rate_closed_in_month' THEN value END), 0) AS closed
  FROM cells GROUP BY ALL
), keys AS (SELECT DISTINCT portfolio_id, scenario FROM cells),
g AS (
  SELECT k.portfolio_id, k.scenario, CAST(r.t AS INTEGER) AS t, coalesce(drv.d, 0) AS d, coalesce(drv.closed, 0) AS closed
  FROM keys k JOIN ods USING (portfolio_id) CROSS JOIN range(0, ods.num_months) r(t)
  LEFT JOIN drv ON drv.portfolio_id = k.portfolio_id AND drv.scenario = k.scenario AND drv.t = r.t
), ns AS (
  SELECT portfolio_id, scenario, t, to_bucket, -max(coalesce(rate, 0)) AS r
  FROM (SELECT DISTINCT f.* FROM flow_rates f JOIN ods USING (portfolio_id) WHERE f.from_bucket = 'new_sale')
  GROUP BY ALL
), a AS (
  SELECT g.portfolio_id, g.scenario, g.t, g.d, g.closed, b.bucket, g.d * coalesce(ns.r, 0) AS amt
  FROM g CROSS JOIN (VALUES ('B1A'), ('B1B'), ('B2'), ('B3'), ('B4+'), ('other')) b(bucket)
  LEFT JOIN ns ON ns.portfolio_id = g.portfolio_id AND ns.scenario = g.scenario AND ns.t = g.t AND ns.to_bucket = b.bucket
), tot AS (SELECT portfolio_id, scenario, t, any_value(d) AS d, any_value(closed) AS closed, sum(amt) AS s FROM a GROUP BY ALL), po AS (
  SELECT DISTINCT m.portfolio_id, m.scenario, m.t, coalesce(m.value, 0) AS p
  FROM member_rates m JOIN ods USING (portfolio_id) WHERE m.sheet = 'paid_off_rate' AND m.member = 'new_sale'
)
SELECT portfolio_id, scenario, t, bucket, amt AS amount FROM a
UNION ALL
SELECT tot.portfolio_id, tot.scenario, tot.t, 'B0', d - s + d * closed + d * coalesce(po.p, 0)
FROM tot LEFT JOIN po USING (portfolio_id, scenario, t)
