-- Promotion-weighted customer and funding rates of each month's new loan sales.
WITH loans AS (SELECT * FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') = 'loan'),
dis AS (
  SELECT portfolio_id, scenario, t, max(coalesce(value, 0)) AS d
  FROM (SELECT DISTINCT dc.* FROM driver_cells dc JOIN loans USING (portfolio_id))
  WHERE sheet = 'other_inputs_new' AND driver = 'disbursement' AND NOT (value IS NULL AND cell_text IS NOT NULL)
  GROUP BY ALL
), keys AS (SELECT DISTINCT portfolio_id, scenario FROM driver_cells JOIN loans USING (portfolio_id) WHERE sheet = 'other_inputs_new'),
grid AS (
  SELECT k.portfolio_id, k.scenario, CAST(r.t AS INTEGER) AS t FROM keys k JOIN loans USING (portfolio_id), range(0, loans.num_months) r(t)
), share AS (
  SELECT DISTINCT m.portfolio_id, m.scenario, m.member AS promo, m.t, coalesce(m.value, 0) AS share
  FROM member_rates m JOIN loans USING (portfolio_id) WHERE m.sheet = 'promo_proportion'
), ciip AS (
  SELECT DISTINCT m.portfolio_id, m.scenario, m.member AS promo, m.t, coalesce(m.value, 0) AS cii
  FROM member_rates m JOIN loans USING (portfolio_id) WHERE m.sheet = 'cii_rate_promo'
), terms AS (SELECT DISTINCT p.* FROM promo_terms p JOIN loans USING (portfolio_id)), g AS (SELECT grid.*, coalesce(dis.d, 0) AS d FROM grid LEFT JOIN dis USING (portfolio_id, scenario, t)),
y AS (
  SELECT s.portfolio_id, s.scenario, s.t, sum(c.cii * s.share * g.d) AS ys
  FROM share s JOIN ciip c USING (portfolio_id, scenario, promo, t) JOIN g USING (portfolio_id, scenario, t) GROUP BY ALL
), f AS (
  SELECT s.portfolio_id, s.scenario, s.t, sum(tm.ftp_rate_promo * s.share * g.d) AS fs
  FROM share s JOIN terms tm USING (portfolio_id, scenario, promo) JOIN g USING (portfolio_id, scenario, t) GROUP BY ALL
)
SELECT g.portfolio_id, g.scenario, g.t,
       CASE WHEN g.d = 0 THEN 0.0 ELSE coalesce(y.ys, 0) / g.d END AS y_new,
       CASE WHEN g.d = 0 THEN 0.0 ELSE -coalesce(f.fs, 0) / g.d END AS f_new
FROM g LEFT JOIN y USING (portfolio_id, scenario, t) LEFT JOIN f USING (portfolio_id, scenario, t)
