-- Monthly step in the new book's rates as promotional loans reach their post-promotion rates.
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
), terms AS (SELECT DISTINCT p.* FROM promo_terms p JOIN loans USING (portfolio_id)), cum AS (
  SELECT g.portfolio_id, g.scenario, g.t,
         (SELECT coalesce(sum(x.d), 0) FROM dis x WHERE x.portfolio_id = g.portfolio_id AND x.scenario = g.scenario
            AND x.t <= g.t - 1) AS cum_prev
  FROM grid g
), live AS (
  SELECT c.portfolio_id, c.scenario, c.t, tm.promo,
         coalesce(s.share * d.d, 0) / c.cum_prev AS w, tm.postpromo, coalesce(ci.cii, 0) AS cii,
         tm.ftp_rate_promo, tm.ftp_rate_postpromo
  FROM cum c JOIN terms tm ON tm.portfolio_id = c.portfolio_id AND tm.scenario = c.scenario
  LEFT JOIN share s ON s.portfolio_id = c.portfolio_id AND s.scenario = c.scenario AND s.promo = tm.promo
                   AND s.t = c.t - coalesce(tm.promo_time, 0)
  LEFT JOIN dis d ON d.portfolio_id = c.portfolio_id AND d.scenario = c.scenario AND d.t = c.t - coalesce(tm.promo_time, 0)
  LEFT JOIN ciip ci ON ci.portfolio_id = c.portfolio_id AND ci.scenario = c.scenario AND ci.promo = tm.promo AND ci.t = c.t
  WHERE c.t >= coalesce(tm.promo_time, 0) AND c.t > 0 AND c.cum_prev <> 0
), steps AS (
  SELECT portfolio_id, scenario, t, sum(w * (postpromo - cii)) AS ys, sum(w * (ftp_rate_promo - ftp_rate_postpromo)) AS fs
  FROM live GROUP BY ALL
)
SELECT g.portfolio_id, g.scenario, g.t, coalesce(s.ys, 0) AS y_step, coalesce(s.fs, 0) AS f_step
FROM grid g LEFT JOIN steps s USING (portfolio_id, scenario, t)
