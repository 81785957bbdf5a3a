-- Earlier card fee rule: net fee income as interchange income times 100/59.
WITH RECURSIVE cc AS (SELECT * FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'creditcard'),
cells AS (
  SELECT DISTINCT d.portfolio_id, d.scenario, d.driver, d.t, coalesce(d.value, 0) AS value
  FROM driver_cells d JOIN cc USING (portfolio_id) WHERE d.sheet = 'other_inputs'
), drv AS (
  SELECT portfolio_id, scenario, t,
    coalesce(max(CASE WHEN driver = 'total_issued_historical' THEN value END), 0) AS hist,
    coalesce(max(CASE WHEN driver = 'attrition_rate' THEN value END), 0) AS attr,
    coalesce(max(CASE WHEN driver = 'monthly_issued' THEN value END), 0) AS mi,
    coalesce(max(CASE WHEN driver = 'activation_rate' THEN value END), 0) AS act,
    coalesce(max(CASE WHEN driver = 'retail_spend_per_activated' THEN value END), 0) AS rs,
    coalesce(max(CASE WHEN driver = 'onl_spend_per_activated' THEN value END), 0) AS os,
    coalesce(max(CASE WHEN driver = 'cash_spend_per_activated' THEN value END), 0) AS cs,
    coalesce(max(CASE WHEN driver = 'emi_to_spending_pc' THEN value END), 0) AS emi_pc,
    coalesce(max(CASE WHEN driver = 'interchange_rate' THEN value END), 0) AS ic_rate
  FROM cells GROUP BY ALL
), keys AS (SELECT DISTINCT portfolio_id, scenario FROM cells),
g AS (
  SELECT k.portfolio_id, k.scenario, CAST(r.t AS INTEGER) AS t, coalesce(drv.attr, 0) AS attr, coalesce(drv.mi, 0) AS mi,
         coalesce(drv.act, 0) AS act, coalesce(drv.rs, 0) AS rs, coalesce(drv.os, 0) AS os, coalesce(drv.cs, 0) AS cs,
         coalesce(drv.emi_pc, 0) AS emi_pc, coalesce(drv.ic_rate, 0) AS ic_rate
  FROM keys k JOIN cc USING (portfolio_id) CROSS JOIN range(0, cc.num_months) r(t)
  LEFT JOIN drv ON drv.portfolio_id = k.portfolio_id AND drv.scenario = k.scenario AND drv.t = r.t
), rec AS (
  SELECT k.portfolio_id, k.scenario, -1 AS t, coalesce(h.hist, 0) AS issued
  FROM keys k LEFT JOIN drv h ON h.portfolio_id = k.portfolio_id AND h.scenario = k.scenario AND h.t = -1
  UNION ALL
  SELECT g.portfolio_id, g.scenario, g.t, rec.issued * (1 - g.attr) + g.mi
  FROM rec JOIN g ON g.portfolio_id = rec.portfolio_id AND g.scenario = rec.scenario AND g.t = rec.t + 1
), stock AS (
  SELECT g.*, rec.issued AS total_issued, rec.issued * g.act AS total_activated
  FROM g JOIN rec USING (portfolio_id, scenario, t)
)
SELECT portfolio_id, scenario, t, total_activated * (rs + os) * ic_rate AS interchange,
       total_activated * (rs + os) * ic_rate * 100 / 59 AS nfi
FROM stock
