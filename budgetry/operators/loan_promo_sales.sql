-- New-book disbursement allocated over promotions, with each promotion's terms.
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
), terms AS (SELECT DISTINCT p.* FROM promo_terms p JOIN loans USING (portfolio_id))
SELECT s.portfolio_id, s.scenario, s.t, s.promo, coalesce(d.d, 0) * s.share AS sales, tm.promo_time, tm.postpromo
FROM share s LEFT JOIN dis d USING (portfolio_id, scenario, t)
LEFT JOIN terms tm ON tm.portfolio_id = s.portfolio_id AND tm.scenario = s.scenario AND tm.promo = s.promo
WHERE s.t >= 0
