-- Probability of default per risk bucket: product of smoothed netflow rates down the first 13 rows.
WITH pf AS (SELECT portfolio_id, regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') AS cls FROM (SELECT * FROM portfolios WHERE NOT starts_with(regexp_extract(source_file, '[^/]*$'), '~$') AND num_months >= 1) WHERE regexp_replace(lower(product_class), '[\s\p{Z}\x0B\x{85}]+', '', 'g') IN ('loan', 'overdraft', 'creditcard')),
rows AS (
  SELECT DISTINCT m.portfolio_id, m.scenario, m.member, m.ord, m.t, coalesce(m.value, 0) AS value, pf.cls
  FROM member_rates m JOIN pf USING (portfolio_id)
  WHERE (pf.cls <> 'creditcard' AND m.sheet = 'netflow_rate') OR (pf.cls = 'creditcard' AND m.sheet = 'netflow_rate_provision')
), smooth AS (
  SELECT *, CASE WHEN cls = 'creditcard' THEN value ELSE
            avg(value) OVER (PARTITION BY portfolio_id, scenario, member ORDER BY t RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) END AS a
  FROM rows
)
SELECT portfolio_id, scenario, t, member, ord,
       product(a) OVER (PARTITION BY portfolio_id, scenario, t ORDER BY ord DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd
FROM smooth WHERE ord < 13 AND t >= -5
